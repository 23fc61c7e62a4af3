-- Average lead times, delay and service rate per product.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
)
SELECT wl.productCode, p.productName, COUNT(*)::BIGINT AS lines,
       AVG(date_diff('day', orderDate, shippedDate)::DOUBLE) AS avg_company_lead_days,
       AVG(date_diff('day', orderDate, requiredDate)::DOUBLE) AS avg_customer_lead_days,
       AVG((date_diff('day', orderDate, shippedDate) - date_diff('day', orderDate, requiredDate))::DOUBLE) AS avg_delay_days,
       AVG(CASE WHEN date_diff('day', orderDate, shippedDate) >= 0 THEN 100.0 ELSE 0.0 END) AS service_rate
FROM wl JOIN products p USING (productCode)
GROUP BY wl.productCode, p.productName
