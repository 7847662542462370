-- uses: clean_orders
SELECT
    batch_date,
    count(*) AS line_count,
    count(*) FILTER (delay < 0) AS future_lines,
    count(*) FILTER (delay = 0) AS same_day_lines,
    count(*) FILTER (delay > 0) AS late_lines,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_days,
    max(delay) AS max_delay_days,
    count(DISTINCT month) FILTER (month < strftime(batch_date, '%Y-%m')) AS months_reopened
FROM (
    SELECT batch_date, (batch_date - order_date_time::DATE)::INTEGER AS delay,
        strftime(order_date_time, '%Y-%m') AS month
    FROM clean_orders
)
GROUP BY batch_date
