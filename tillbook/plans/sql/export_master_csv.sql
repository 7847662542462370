SELECT
    entity,
    nullif(COLUMNS(['customer_id', 'order_id', 'sku_id', 'customer_name', 'mobile_number', 'region']), ''),
    date_trunc('second', order_date_time) AS order_date_time,
    sku_count,
    total_amount
FROM (
    SELECT 'customer' AS entity, customer_id, NULL AS order_id, NULL AS sku_id, * EXCLUDE (customer_id)
    FROM master_customers
    UNION ALL BY NAME
    SELECT 'order_line' AS entity, * FROM master_order_lines
)
