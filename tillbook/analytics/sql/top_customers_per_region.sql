-- uses: matched_orders
WITH spend AS (
    SELECT region, customer_id, sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS total_spend
    FROM matched_orders
    WHERE order_date_time >= TIMESTAMP '2024-09-01 09:30:00'
    GROUP BY ALL
)
SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY total_spend DESC, customer_id))::INTEGER AS position,
    customer_id,
    total_spend,
    total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY region), 0)::DOUBLE AS region_share
FROM spend
QUALIFY position <= 10
