-- The columns of regional_order_forecast that do not depend on the model.
-- uses: matched_orders
SELECT
    region,
    DATE '2024-09-01' + ahead::INTEGER AS forecast_date,
    count(*) FILTER (day = DATE '2024-09-01' + ahead::INTEGER) AS actual_orders,
    count(*) FILTER (day = DATE '2024-08-25' + (ahead % 7)::INTEGER) AS naive_orders
FROM matched_orders, range(28) days (ahead)
GROUP BY region, ahead
HAVING min(day) < DATE '2024-09-01'
