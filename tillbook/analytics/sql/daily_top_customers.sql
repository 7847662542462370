-- uses: trailing_windows
WITH spend AS (
    SELECT report_date, customer_id, count(*) AS order_count,
        sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS total_spend
    FROM trailing_windows
    GROUP BY ALL
)
SELECT
    report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY total_spend DESC, customer_id))::INTEGER AS position,
    customer_id, order_count, total_spend
FROM spend
QUALIFY position <= 10
