WITH shared AS (
    SELECT
        order_id,
        sku_id,
        greatest(coalesce(sku_count, 0), 0) AS line_units,
        strftime(max(order_date_time) OVER whole, '%Y-%m') AS month,
        (max(coalesce(total_amount, 0)) OVER whole)::DOUBLE * CASE
            WHEN sum(line_units) OVER whole = 0 THEN 1 / count(*) OVER whole
            ELSE line_units / sum(line_units) OVER whole
        END AS share
    FROM master_order_lines
    WINDOW whole AS (PARTITION BY order_id)
)
SELECT month, sku_id, count(DISTINCT order_id) AS orders_count, sum(line_units)::BIGINT AS units,
    sum(share) AS allocated_revenue
FROM shared
GROUP BY ALL
