SELECT order_date_time AS value, value >= cutoff AS result, count(*) AS row_count, cutoff
FROM (SELECT *, TIMESTAMP '2024-09-01 09:30:00' AS cutoff FROM warehouse_orders)
GROUP BY ALL
