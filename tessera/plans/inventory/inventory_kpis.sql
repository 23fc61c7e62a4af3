-- Safety stock, reorder point and inventory turnover per product.
WITH wl AS (
    SELECT DISTINCT l.*, h.orderDate, h.requiredDate, h.shippedDate, h.status
    FROM order_lines l JOIN order_headers h USING (orderNumber)
    WHERE h.status = 'Shipped' AND h.orderDate >= DATE '2004-06-01'
),
ps AS (
    SELECT wl.productCode, p.productName, p.quantityInStock, p.buyPrice,
           SUM(quantityOrdered)::BIGINT AS units,
           SUM(quantityOrdered * priceEach)::DECIMAL(38,2) AS revenue,
           COUNT(*)::BIGINT AS lines,
           AVG(priceEach::DOUBLE) AS mean_price,
           AVG(quantityOrdered::DOUBLE) AS mean_line_quantity,
           AVG(date_diff('day', orderDate, shippedDate)::DOUBLE) AS avg_lead_days
    FROM wl JOIN products p USING (productCode)
    GROUP BY wl.productCode, p.productName, p.quantityInStock, p.buyPrice
),
ms AS (
    SELECT productCode, COUNT(*)::INT AS months, STDDEV_SAMP(m_units::DOUBLE) AS demand_std
    FROM (SELECT productCode, date_trunc('month', orderDate) AS m, SUM(quantityOrdered) AS m_units
          FROM wl GROUP BY ALL) GROUP BY productCode
)
SELECT ps.productCode, productName, quantityInStock, units AS sales,
       units::DOUBLE / 360 AS daily_avg_sales, avg_lead_days, demand_std,
       demand_std * CASE WHEN avg_lead_days >= 0 THEN sqrt(avg_lead_days) END * 1.65 AS safety_stock,
       demand_std * CASE WHEN avg_lead_days >= 0 THEN sqrt(avg_lead_days) END * 1.65
           + units::DOUBLE / 360 * avg_lead_days AS reorder_point,
       (quantityInStock - units)::BIGINT AS end_stock,
       100.0 * units / NULLIF((quantityInStock + (quantityInStock - units))::DOUBLE / 2, 0) AS inventory_turnover
FROM ps JOIN ms USING (productCode)
