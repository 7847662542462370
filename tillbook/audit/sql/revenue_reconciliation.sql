-- uses: order_level_files
WITH whole_orders AS (
    SELECT order_id, strftime(max(order_date_time), '%Y-%m') AS month,
        sum(coalesce(total_amount, 0)) AS over_lines, max(coalesce(total_amount, 0)) AS total
    FROM master_order_lines
    GROUP BY order_id
),
credits AS (
    SELECT order_id, sum(order_total) AS credited FROM order_level_files WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT
    month,
    count(*) AS orders_count,
    sum(over_lines)::DECIMAL(28, 2) AS line_sum,
    sum(total)::DECIMAL(28, 2) AS order_sum,
    coalesce(sum(total) FILTER (credited IS NULL), 0)::DECIMAL(28, 2) AS unmatched_sum,
    coalesce(sum(credited), 0)::DECIMAL(28, 2) AS reported_revenue,
    (reported_revenue + unmatched_sum - order_sum)::DECIMAL(28, 2) AS attribution_gap
FROM whole_orders LEFT JOIN credits USING (order_id)
GROUP BY month
