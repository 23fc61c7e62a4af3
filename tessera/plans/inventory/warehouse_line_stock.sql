-- Stock and product count per product line and warehouse.
SELECT p.productLine, w.warehouseCode, w.warehouseName, COUNT(*)::BIGINT AS products,
       SUM(p.quantityInStock)::BIGINT AS stock, TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) AS pct_cap
FROM products p JOIN warehouses w ON w.warehouseCode = p.warehouseCode
GROUP BY ALL
