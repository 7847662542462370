SELECT region AS value, coalesce(nullif(region, ''), 'Unknown') AS result, count(*) AS row_count
FROM warehouse_customers
GROUP BY ALL
