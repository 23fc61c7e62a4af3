-- Line fact of the window with product, order and warehouse attributes.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
)
SELECT wl.orderNumber, wl.orderLineNumber, wl.productCode, p.productName, p.productLine,
       p.quantityInStock, p.buyPrice, wl.quantityOrdered, wl.priceEach, wl.orderDate,
       wl.requiredDate, wl.shippedDate, wl.status, w.warehouseCode, w.warehouseName,
       TRY_CAST(trim(w.warehousePctCap) AS DOUBLE) AS warehousePctCap
FROM wl JOIN products p USING (productCode) JOIN warehouses w ON w.warehouseCode = p.warehouseCode
