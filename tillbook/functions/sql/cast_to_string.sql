SELECT total_amount AS value, regexp_replace(value::VARCHAR, '\.00$', '') AS result, count(*) AS row_count
FROM master_order_lines
GROUP BY ALL
