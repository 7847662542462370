-- uses: repeat_customers_files, monthly_trends_files, regional_revenue_files, top_customers_files
SELECT 'repeat_customers' AS kpi, row_number() OVER (ORDER BY customer_id) AS position, customer_id AS label,
    order_count::DOUBLE AS value
FROM repeat_customers_files
UNION ALL
SELECT 'monthly_trends', row_number() OVER (ORDER BY month), month, orders_count
FROM monthly_trends_files
UNION ALL
SELECT 'regional_revenue', row_number() OVER (ORDER BY region NULLS FIRST),
    coalesce(nullif(region, ''), 'Unknown'), revenue
FROM regional_revenue_files
UNION ALL
SELECT 'top_customers', row_number() OVER (ORDER BY total_spend DESC, customer_id), customer_id, total_spend
FROM top_customers_files
