-- uses: order_level_files
SELECT customer_id, count(DISTINCT order_id) AS order_count
FROM order_level_files
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING order_count > 1
ORDER BY customer_id
