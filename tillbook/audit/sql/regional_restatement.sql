-- uses: merge_customer_master, merge_order_master
WITH old_orders AS (
    SELECT order_id, mobile_number, max(coalesce(total_amount, 0)) AS total FROM master_order_lines GROUP BY ALL
),
new_orders AS (
    SELECT order_id, mobile_number, max(coalesce(total_amount, 0)) AS total FROM merge_order_master GROUP BY ALL
),
credits AS (
    SELECT 'before' AS state, * FROM master_customers JOIN old_orders USING (mobile_number)
    UNION ALL BY NAME
    SELECT 'customers merged' AS state, * FROM merge_customer_master JOIN old_orders USING (mobile_number)
    UNION ALL BY NAME
    SELECT 'orders merged' AS state, * FROM master_customers JOIN new_orders USING (mobile_number)
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM merge_customer_master JOIN new_orders USING (mobile_number)
),
sums AS (
    SELECT
        region,
        coalesce(sum(total) FILTER (state = 'before'), 0) AS opening,
        coalesce(sum(total) FILTER (state = 'customers merged'), 0) AS halfway,
        coalesce(sum(total) FILTER (state = 'after'), 0) AS closing
    FROM credits
    WHERE mobile_number <> ''
    GROUP BY region
)
SELECT
    region,
    opening::DECIMAL(28, 2) AS revenue_before,
    (halfway - opening)::DECIMAL(28, 2) AS customer_effect,
    (closing - halfway)::DECIMAL(28, 2) AS order_effect,
    closing::DECIMAL(28, 2) AS revenue_after
FROM sums
