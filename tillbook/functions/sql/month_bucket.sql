SELECT order_date_time AS value, strftime(value, '%Y-%m') AS result, count(*) AS row_count
FROM warehouse_orders
GROUP BY ALL
