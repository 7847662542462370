-- uses: order_level_files
SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS orders_count
FROM order_level_files
GROUP BY ALL
ORDER BY month
