SELECT order_date_time AS value, order_date_time AS result, count(*) AS row_count
FROM master_order_lines
GROUP BY ALL
