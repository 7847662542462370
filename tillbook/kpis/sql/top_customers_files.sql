-- uses: order_level_files
SELECT customer_id, sum(order_total)::DOUBLE AS total_spend
FROM order_level_files
WHERE customer_id IS NOT NULL AND order_date_time >= TIMESTAMP '2024-09-01 09:30:00'
GROUP BY ALL
ORDER BY total_spend DESC, customer_id
LIMIT 10
