-- uses: clean_customers, clean_orders
WITH arrivals AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY entity, customer_id, order_id, sku_id ORDER BY batch_date DESC NULLS LAST, seq DESC, row_no DESC
        ) AS recency
    FROM (
        SELECT 'customer' AS entity, * FROM (FROM master_customers UNION ALL BY NAME FROM clean_customers)
        UNION ALL BY NAME
        SELECT 'order_line' AS entity, * FROM (FROM master_order_lines UNION ALL BY NAME FROM clean_orders)
    )
),
standing AS (
    FROM arrivals
    WHERE batch_date IS DISTINCT FROM DATE '2024-11-15'
    QUALIFY recency = min(recency) OVER (PARTITION BY entity, customer_id, order_id, sku_id)
)
SELECT
    lost.entity, lost.customer_id, lost.order_id, lost.sku_id,
    CASE WHEN s.entity IS NULL THEN 'removed' ELSE 'restored' END AS action,
    s.batch_date AS restored_from, s.customer_name, s.mobile_number, s.region, s.loyalty_tier,
    s.order_date_time, s.sku_count, s.total_amount, s.channel
FROM arrivals AS lost
LEFT JOIN standing AS s
    ON lost.customer_id IS NOT DISTINCT FROM s.customer_id
    AND lost.order_id IS NOT DISTINCT FROM s.order_id
    AND lost.sku_id IS NOT DISTINCT FROM s.sku_id
WHERE lost.recency = 1 AND lost.batch_date = DATE '2024-11-15'
