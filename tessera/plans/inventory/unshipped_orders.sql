-- Orders of the window whose status is set and not exactly 'Shipped'.
SELECT orderNumber, orderDate, shippedDate, status, comments
FROM order_headers
WHERE orderDate >= DATE '2004-06-01' AND status IS NOT NULL AND status <> 'Shipped'
