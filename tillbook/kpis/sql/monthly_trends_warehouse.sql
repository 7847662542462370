SELECT strftime(order_date_time, '%Y-%m') AS month, count(*) AS orders_count
FROM warehouse_orders
GROUP BY ALL
ORDER BY month NULLS FIRST
