WITH customers AS (
    SELECT 1 AS offer, * FROM warehouse_customers
    UNION ALL BY NAME SELECT unnest([2, 3]) AS offer, * FROM master_customers
    UNION ALL BY NAME SELECT 4 AS offer, * FROM raw_customers
),
orders AS (
    SELECT unnest([1, 3, 4]) AS offer, * FROM warehouse_orders
    UNION ALL BY NAME SELECT 2 AS offer, * FROM master_order_lines
),
judged AS (
    SELECT
        offer, 'customers' AS table_name,
        customer_id IS NULL OR count(*) OVER (PARTITION BY offer, customer_id) > 1 AS bad_key,
        false AS orphan,
        length(customer_id) > 50 OR length(customer_name) > 255 OR length(mobile_number) > 20
            OR length(region) > 100 AS too_long
    FROM customers
    UNION ALL
    SELECT
        offer, 'orders',
        order_id IS NULL OR count(*) OVER (PARTITION BY offer, order_id) > 1,
        customer_id IS NOT NULL
            AND NOT EXISTS (FROM customers c WHERE c.offer = orders.offer AND c.customer_id = orders.customer_id),
        length(order_id) > 50 OR length(sku_id) > 50 OR length(mobile_number) > 20 OR length(customer_id) > 50
    FROM orders
),
counted AS (
    SELECT
        offer, table_name,
        count(bad_key) AS offered_rows,
        count(*) FILTER (bad_key) AS bad_key_rows,
        count(*) FILTER (orphan) AS orphan_rows,
        count(*) FILTER (too_long) AS too_long_rows
    FROM (SELECT offer, unnest(['customers', 'orders']) AS table_name FROM (SELECT unnest([1, 2, 3, 4]) AS offer))
    LEFT JOIN judged USING (offer, table_name)
    GROUP BY offer, table_name
)
SELECT
    *,
    coalesce(arg_max(offered_rows, offer) FILTER (adopted) OVER (PARTITION BY table_name ORDER BY offer), 0) AS rows_after
FROM (SELECT *, sum(bad_key_rows + orphan_rows + too_long_rows) OVER (PARTITION BY offer) = 0 AS adopted FROM counted)
