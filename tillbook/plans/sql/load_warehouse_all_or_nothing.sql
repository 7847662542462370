-- uses: merge_customer_master, merge_order_master
WITH tables AS (
    SELECT
        'customers' AS table_name,
        count(*) AS source_rows,
        count(*) FILTER (length(customer_id) > 50 OR length(customer_name) > 255 OR length(mobile_number) > 20
            OR length(region) > 100) AS too_long_rows,
        (SELECT count(*) FROM warehouse_customers) AS rows_before,
        (SELECT count(*) FROM merge_customer_master ANTI JOIN warehouse_customers USING (customer_id)) AS added
    FROM merge_customer_master
    UNION ALL
    SELECT
        'orders',
        count(*),
        count(*) FILTER (length(order_id) > 50 OR length(sku_id) > 50 OR length(mobile_number) > 20),
        (SELECT count(*) FROM warehouse_orders),
        (SELECT count(DISTINCT order_id) FROM merge_order_master ANTI JOIN warehouse_orders USING (order_id))
    FROM merge_order_master
)
SELECT
    table_name, source_rows, too_long_rows,
    sum(too_long_rows) OVER () = 0 AS committed,
    rows_before,
    rows_before + CASE WHEN committed THEN added ELSE 0 END AS rows_after
FROM tables
