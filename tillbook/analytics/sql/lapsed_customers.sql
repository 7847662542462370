WITH past AS (FROM warehouse_orders WHERE order_date_time < TIMESTAMP '2024-10-01'),
gapped AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, order_date_time::DATE AS day FROM past)
),
rhythms AS (
    SELECT customer_id, (DATE '2024-10-01' - max(day))::INTEGER AS days_silent, avg(gap) AS usual_gap_days
    FROM gapped
    GROUP BY customer_id
    HAVING count(*) >= 4 AND days_silent * count(gap) > 3 * sum(gap)
),
totals AS (
    SELECT customer_id, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend
    FROM past
    GROUP BY customer_id
)
SELECT customer_id, customer_name, mobile_number, region, order_count, total_spend, days_silent, usual_gap_days
FROM warehouse_customers JOIN totals USING (customer_id) JOIN rhythms USING (customer_id)
