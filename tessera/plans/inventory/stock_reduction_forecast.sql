-- Stock cut to window sales, forecast turnover and purchase need per product.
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
),
f AS (
    SELECT productCode, productName, quantityInStock AS stock, units AS sales,
           CASE WHEN quantityInStock > units THEN 100.0 * (quantityInStock - units) / quantityInStock ELSE 0.0 END AS pct_reduction
    FROM ps
),
g AS (SELECT *, stock - stock * pct_reduction / 100.0 AS forecast_qty FROM f),
h AS (SELECT *, (forecast_qty + (forecast_qty - sales)) / 2.0 AS forecast_avg_stock FROM g)
SELECT productCode, productName, stock, sales, pct_reduction, forecast_qty, forecast_avg_stock,
       100.0 * sales / NULLIF(forecast_avg_stock, 0) AS forecast_turnover,
       100.0 * sales / NULLIF((stock + (stock - sales))::DOUBLE / 2, 0) AS inventory_turnover,
       (CASE WHEN sales > stock THEN sales - stock ELSE 0 END)::BIGINT AS stock_to_purchase
FROM h
