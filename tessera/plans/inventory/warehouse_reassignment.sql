-- Stock per product line under its original and proposed warehouse.
WITH counted AS (
    SELECT p.*, w.warehouseName,
           COALESCE(CASE p.productLine WHEN 'Ships' THEN 'Westmoor' WHEN 'Trains' THEN 'Eastgate'
                                       WHEN 'Trucks and Buses' THEN 'Westmoor' END, w.warehouseName) AS proposed
    FROM products p JOIN warehouses w ON w.warehouseCode = p.warehouseCode
    WHERE p.productCode IN (SELECT productCode FROM order_lines)
)
SELECT productLine, warehouseName AS original_warehouse, proposed AS proposed_warehouse,
       COUNT(*)::BIGINT AS products, SUM(quantityInStock)::BIGINT AS stock
FROM counted GROUP BY ALL
