WITH timed AS (
    SELECT *, date_trunc('month', order_date_time) AS start, min(start) OVER (PARTITION BY customer_id) AS joined
    FROM warehouse_orders
    WHERE order_date_time IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM timed),
months AS (
    SELECT
        strftime(start, '%Y-%m') AS month,
        count(order_id) AS orders_count,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT customer_id) FILTER (joined = start) AS new_customers,
        count(DISTINCT customer_id) FILTER (joined < start) AS returning_customers
    FROM calendar LEFT JOIN timed USING (start)
    GROUP BY start
)
SELECT
    month, orders_count, revenue,
    (sum(revenue) OVER (ORDER BY month))::DECIMAL(28, 2) AS cumulative_revenue,
    new_customers, returning_customers,
    orders_count / nullif(lag(orders_count, 1) OVER (ORDER BY month), 0) - 1 AS month_growth,
    orders_count / nullif(lag(orders_count, 12) OVER (ORDER BY month), 0) - 1 AS year_growth
FROM months
