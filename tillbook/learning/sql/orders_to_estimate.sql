-- The columns of estimate_missing_totals that do not depend on the model.
SELECT order_id, count(*) AS line_count, max(total_amount) AS known_total
FROM master_order_lines
GROUP BY order_id
HAVING known_total IS NULL OR max(order_date_time) >= DATE '2024-09-01'
