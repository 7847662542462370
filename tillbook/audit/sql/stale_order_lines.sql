-- uses: clean_orders, merge_order_master
WITH sent AS (SELECT order_id, max(batch_date) AS last_sent FROM clean_orders GROUP BY ALL),
latest AS (
    SELECT order_id, total_amount AS latest_amount
    FROM merge_order_master
    QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
)
SELECT
    order_id, sku_id, batch_date AS line_batch_date, last_sent, total_amount, latest_amount,
    coalesce(total_amount, 0) > coalesce(latest_amount, 0) AS inflates_total
FROM merge_order_master JOIN sent USING (order_id) JOIN latest USING (order_id)
WHERE batch_date IS NULL OR batch_date < last_sent
