-- uses: master_last_lines, upsert_customers
WITH incoming AS (
    SELECT
        order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount,
        (SELECT max(customer_id) FROM upsert_customers c WHERE c.mobile_number = nullif(l.mobile_number, ''))
            AS customer_id
    FROM master_last_lines l
),
compared AS (
    SELECT m.*, w.order_id IS NULL AS is_new, concat_ws(',',
        CASE WHEN m.customer_id IS DISTINCT FROM w.customer_id THEN 'customer_id' END,
        CASE WHEN m.mobile_number IS DISTINCT FROM w.mobile_number THEN 'mobile_number' END,
        CASE WHEN m.order_date_time IS DISTINCT FROM w.order_date_time THEN 'order_date_time' END,
        CASE WHEN m.sku_count IS DISTINCT FROM w.sku_count THEN 'sku_count' END,
        CASE WHEN m.sku_id IS DISTINCT FROM w.sku_id THEN 'sku_id' END,
        CASE WHEN m.total_amount IS DISTINCT FROM w.total_amount THEN 'total_amount' END) AS differing
    FROM incoming m LEFT JOIN warehouse_orders w ON w.order_id = m.order_id
)
SELECT
    * EXCLUDE (is_new, differing),
    CASE WHEN is_new THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'updated' END AS action,
    CASE WHEN NOT is_new THEN nullif(differing, '') END AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', NULL FROM warehouse_orders ANTI JOIN incoming USING (order_id)
