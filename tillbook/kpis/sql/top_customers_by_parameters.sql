WITH requests (tz, cutoff, row_limit) AS (
    VALUES
        ('Asia/Kolkata', TIMESTAMP '2024-09-01 09:30:00', 10),
        ('UTC', TIMESTAMP '2024-09-01 04:00:00', 25),
        ('America/Los_Angeles', TIMESTAMP '2024-08-31 21:00:00', 100)
),
spend AS (
    SELECT tz, cutoff, row_limit, c.*, sum(total_amount)::DOUBLE AS total_spend
    FROM warehouse_customers c
    JOIN warehouse_orders USING (customer_id)
    JOIN requests ON order_date_time >= cutoff
    GROUP BY ALL
)
SELECT
    tz,
    cutoff,
    row_number() OVER (PARTITION BY tz ORDER BY total_spend DESC NULLS LAST, customer_id) AS position,
    customer_id, customer_name, mobile_number, region, total_spend
FROM spend
QUALIFY position <= row_limit
