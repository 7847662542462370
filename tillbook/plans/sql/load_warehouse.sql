-- uses: upsert_customers, upsert_orders
WITH too_long AS (
    SELECT 1 FROM master_customers
    WHERE length(customer_id) > 50 OR length(customer_name) > 255 OR length(mobile_number) > 20
        OR length(region) > 100
    UNION ALL
    SELECT 1 FROM master_order_lines
    WHERE length(order_id) > 50 OR length(sku_id) > 50 OR length(mobile_number) > 20
)
SELECT
    entity, customer_id, order_id, sku_id, customer_name, mobile_number, region, order_date_time, sku_count,
    total_amount
FROM (
    SELECT 'customer' AS entity, * FROM upsert_customers WHERE NOT EXISTS (FROM too_long)
    UNION ALL BY NAME
    SELECT 'order' AS entity, * FROM upsert_orders WHERE NOT EXISTS (FROM too_long)
    UNION ALL BY NAME
    SELECT 'customer' AS entity, * FROM warehouse_customers WHERE EXISTS (FROM too_long)
    UNION ALL BY NAME
    SELECT 'order' AS entity, * FROM warehouse_orders WHERE EXISTS (FROM too_long)
)
