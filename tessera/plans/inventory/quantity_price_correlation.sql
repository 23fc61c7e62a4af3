-- Pearson correlation of quantity and unit price over the window lines.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
)
SELECT COUNT(*)::BIGINT AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(quantityOrdered::DOUBLE) > 0 AND VAR_POP(priceEach::DOUBLE) > 0
            THEN CORR(quantityOrdered::DOUBLE, priceEach::DOUBLE) END AS correlation
FROM wl
