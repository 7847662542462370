WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2024-10-01' - max(order_date_time)::DATE)::INTEGER AS recency_days,
        count(*) AS order_count,
        sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS total_spend
    FROM warehouse_orders
    WHERE customer_id IS NOT NULL AND order_date_time < TIMESTAMP '2024-10-01 00:00:00'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
