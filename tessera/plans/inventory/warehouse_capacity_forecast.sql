-- Each warehouse's used capacity after moving product lines.
WITH counted AS (
    SELECT p.*, w.warehouseName,
           COALESCE(CASE p.productLine WHEN 'Ships' THEN 'Westmoor' WHEN 'Trains' THEN 'Eastgate'
                                       WHEN 'Trucks and Buses' THEN 'Westmoor' END, w.warehouseName) AS proposed
    FROM products p JOIN warehouses w ON w.warehouseCode = p.warehouseCode
    WHERE p.productCode IN (SELECT productCode FROM order_lines)
),
o AS (SELECT warehouseCode, SUM(quantityInStock) AS s FROM counted GROUP BY ALL),
n AS (SELECT proposed, SUM(quantityInStock) AS s FROM counted GROUP BY ALL)
SELECT w.warehouseCode, w.warehouseName, COALESCE(o.s, 0)::BIGINT AS original_stock,
       COALESCE(n.s, 0)::BIGINT AS proposed_stock, TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) AS pct_cap,
       TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) * COALESCE(n.s, 0) / NULLIF(COALESCE(o.s, 0)::DOUBLE, 0) AS proposed_pct_cap
FROM warehouses w LEFT JOIN o ON o.warehouseCode = w.warehouseCode LEFT JOIN n ON n.proposed = w.warehouseName
