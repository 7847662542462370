-- uses: order_level_files
SELECT region, sum(order_total)::DOUBLE AS revenue
FROM order_level_files
WHERE customer_id IS NOT NULL
GROUP BY ALL
ORDER BY region NULLS FIRST
