SELECT total_amount AS value, coalesce(total_amount, 0) AS result, count(*) AS row_count
FROM master_order_lines
GROUP BY ALL
