-- Revenue share, rank, cumulative share and ABC class per product.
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
sh AS (SELECT *, 100.0 * revenue::DOUBLE / SUM(revenue::DOUBLE) OVER () AS revenue_share FROM ps),
rk AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY revenue_share DESC, productCode) AS rnk,
           SUM(revenue_share) OVER (ORDER BY revenue_share DESC, productCode
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share,
           COUNT(*) OVER () AS n
    FROM sh
)
SELECT rnk::INT AS rank, productCode, productName, units, revenue, revenue_share, cumulative_share,
       100.0 * rnk / n AS item_share,
       CASE WHEN cumulative_share <= 40 THEN 'A' WHEN cumulative_share <= 80 THEN 'B' ELSE 'C' END AS abc_class
FROM rk
