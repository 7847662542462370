WITH stages (stage) AS (VALUES ('raw'), ('master'), ('warehouse')),
rules (rule) AS (
    VALUES ('customer_key'), ('customer_length'), ('order_key'), ('order_sku'), ('order_length'), ('foreign_key')
),
customer_rows AS (
    SELECT 'raw' AS stage, customer_id, customer_name, mobile_number, region FROM raw_customers
    UNION ALL SELECT 'master', customer_id, customer_name, mobile_number, region FROM master_customers
    UNION ALL SELECT 'warehouse', customer_id, customer_name, mobile_number, region FROM warehouse_customers
),
order_rows AS (
    SELECT 'raw' AS stage, order_id, sku_id, mobile_number FROM raw_order_lines
    UNION ALL SELECT 'master', order_id, sku_id, mobile_number FROM master_order_lines
    UNION ALL SELECT 'warehouse', order_id, sku_id, mobile_number FROM warehouse_orders
),
verdicts (stage, rule, broken) AS (
    SELECT stage, 'customer_key', customer_id IS NULL OR count(*) OVER (PARTITION BY stage, customer_id) > 1
    FROM customer_rows
    UNION ALL
    SELECT stage, 'customer_length',
        length(customer_id) > 50 OR length(customer_name) > 255 OR length(mobile_number) > 20 OR length(region) > 100
    FROM customer_rows
    UNION ALL
    SELECT stage, 'order_key', order_id IS NULL OR count(*) OVER (PARTITION BY stage, order_id) > 1
    FROM order_rows
    UNION ALL
    SELECT stage, 'order_sku', count(order_id || sku_id) OVER (PARTITION BY stage, order_id, sku_id) > 1
    FROM order_rows
    UNION ALL
    SELECT stage, 'order_length', length(order_id) > 50 OR length(sku_id) > 50 OR length(mobile_number) > 20
    FROM order_rows
    UNION ALL
    SELECT s.stage, 'foreign_key', o.customer_id IS NOT NULL AND NOT EXISTS (
        FROM customer_rows c WHERE c.stage = s.stage AND c.customer_id = o.customer_id)
    FROM warehouse_orders o, stages s
)
SELECT s.stage, r.rule, count(v.rule) AS checked, count(*) FILTER (broken) AS violations
FROM stages s
CROSS JOIN rules r
LEFT JOIN verdicts v ON v.stage = s.stage AND v.rule = r.rule
GROUP BY ALL
