WITH gapped AS (
    SELECT *, order_date_time::DATE - lag(order_date_time::DATE) OVER (
        PARTITION BY customer_id ORDER BY order_date_time) AS gap
    FROM warehouse_orders
)
SELECT
    customer_id,
    region,
    count(order_id) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
    min(order_date_time) AS first_order_time,
    max(order_date_time) AS last_order_time,
    median(gap) AS median_gap_days,
    max(gap)::INTEGER AS longest_gap_days
FROM warehouse_customers LEFT JOIN gapped USING (customer_id)
GROUP BY ALL
