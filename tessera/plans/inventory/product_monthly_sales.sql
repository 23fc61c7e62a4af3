-- Units, revenue and lines per product and calendar month of the window.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
)
SELECT productCode, date_trunc('month', orderDate)::DATE AS month,
       SUM(quantityOrdered)::BIGINT AS units, SUM(quantityOrdered * priceEach)::DECIMAL(38,2) AS revenue,
       COUNT(*)::BIGINT AS lines
FROM wl GROUP BY ALL
