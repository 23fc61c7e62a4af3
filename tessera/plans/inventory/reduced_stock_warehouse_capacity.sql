-- Warehouse capacity when stock is cut to window sales and chosen lines move.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
),
sales AS (SELECT productCode, SUM(quantityOrdered) AS q FROM wl GROUP BY ALL),
sold AS (
    SELECT COALESCE(CASE WHEN p.productLine IN ('Vintage Cars', 'Planes', 'Motorcycles', 'Classic Cars')
                         THEN 'Southbay' END, w.warehouseName) AS target, s.q
    FROM sales s JOIN products p USING (productCode) LEFT JOIN warehouses w ON w.warehouseCode = p.warehouseCode
),
o AS (SELECT warehouseCode, SUM(quantityInStock) AS s FROM products GROUP BY ALL),
n AS (SELECT target, SUM(q) AS s FROM sold GROUP BY ALL)
SELECT w.warehouseCode, w.warehouseName, COALESCE(o.s, 0)::BIGINT AS original_stock,
       COALESCE(n.s, 0)::BIGINT AS proposed_stock, TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) AS pct_cap,
       TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) * COALESCE(n.s, 0) / NULLIF(COALESCE(o.s, 0)::DOUBLE, 0) AS proposed_pct_cap
FROM warehouses w LEFT JOIN o ON o.warehouseCode = w.warehouseCode LEFT JOIN n ON n.target = w.warehouseName
