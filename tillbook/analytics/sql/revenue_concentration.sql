WITH spend AS (
    SELECT customer_id, sum(total_amount)::DECIMAL(28, 2) AS total_spend
    FROM warehouse_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING total_spend > 0
)
SELECT
    customer_id,
    row_number() OVER ranking AS position,
    total_spend,
    (sum(total_spend) OVER ranking)::DECIMAL(28, 2) AS cumulative_spend,
    cumulative_spend::DOUBLE / (sum(total_spend) OVER ())::DOUBLE AS cumulative_share
FROM spend
WINDOW ranking AS (ORDER BY total_spend DESC, customer_id)
