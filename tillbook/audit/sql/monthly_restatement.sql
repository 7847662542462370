-- uses: merge_order_master
WITH earlier AS (
    SELECT order_id, strftime(max(order_date_time), '%Y-%m') AS month, max(coalesce(total_amount, 0)) AS total
    FROM master_order_lines
    GROUP BY order_id
),
later AS (
    SELECT order_id, strftime(max(order_date_time), '%Y-%m') AS month, max(coalesce(total_amount, 0)) AS total
    FROM merge_order_master
    GROUP BY order_id
),
sides AS (
    SELECT false AS is_after, e.month, e.total, l.month AS other FROM earlier e LEFT JOIN later l USING (order_id)
    UNION ALL
    SELECT true, l.month, l.total, e.month FROM later l LEFT JOIN earlier e USING (order_id)
)
SELECT
    month,
    count(*) FILTER (NOT is_after) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    count(*) FILTER (is_after AND other IS NULL) AS orders_new,
    count(*) FILTER (is_after AND other <> month) AS orders_moved_in,
    count(*) FILTER (NOT is_after AND other <> month) AS orders_moved_out,
    coalesce(sum(total) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(total) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after
FROM sides
GROUP BY month
