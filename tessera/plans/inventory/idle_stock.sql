-- Products in stock by the time since their last shipped sale.
WITH sales AS (
    SELECT l.productCode, MAX(h.orderDate) AS last_sold
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped'
    GROUP BY l.productCode
)
SELECT p.productCode, p.productName, p.productLine, p.quantityInStock,
       (p.quantityInStock * p.buyPrice)::DECIMAL(38,2) AS stock_value, s.last_sold,
       date_diff('day', s.last_sold, (SELECT MAX(orderDate) FROM order_headers))::INT AS idle_days,
       COALESCE(s.last_sold >= DATE '2004-06-01', FALSE) AS sold_in_window
FROM products p LEFT JOIN sales s USING (productCode)
WHERE p.quantityInStock > 0
