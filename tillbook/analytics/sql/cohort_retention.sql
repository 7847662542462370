WITH timed AS (
    SELECT *, date_trunc('month', min(order_date_time) OVER (PARTITION BY customer_id)) AS cohort
    FROM warehouse_orders
    WHERE customer_id IS NOT NULL AND order_date_time IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM timed GROUP BY ALL)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_date_time)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS revenue
FROM timed JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
