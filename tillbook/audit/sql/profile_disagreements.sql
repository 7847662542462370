-- uses: order_level_files, master_last_lines, master_owners
WITH by_files AS (
    SELECT
        order_id,
        count(customer_id) AS files_customers,
        coalesce(sum(order_total) FILTER (customer_id IS NOT NULL), 0)::DECIMAL(28, 2) AS files_revenue,
        max(order_date_time) AS files_time
    FROM order_level_files
    GROUP BY order_id
),
by_warehouse AS (
    SELECT
        order_id,
        customer_id AS warehouse_customer_id,
        coalesce(CASE WHEN customer_id IS NOT NULL THEN total_amount END, 0)::DECIMAL(28, 2) AS warehouse_revenue,
        order_date_time AS warehouse_time
    FROM master_last_lines LEFT JOIN master_owners USING (mobile_number)
)
FROM by_files JOIN by_warehouse USING (order_id)
WHERE files_revenue <> warehouse_revenue OR files_time <> warehouse_time
    OR files_customers <> (warehouse_customer_id IS NOT NULL)::INTEGER
