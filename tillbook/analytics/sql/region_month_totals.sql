-- uses: matched_orders
SELECT
    ['region_month', 'region', 'month', 'total'][grouping(region, month) + 1] AS level,
    region,
    month,
    count(*) AS orders_count,
    count(DISTINCT customer_id) AS customers,
    len(list_filter(map_values(histogram(customer_id)), lambda orders: orders > 1)) AS repeat_customers,
    sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS revenue,
    median(total_amount::DOUBLE) AS median_order_value
FROM matched_orders
WHERE order_date_time IS NOT NULL
GROUP BY CUBE (region, month)
HAVING orders_count > 0
