-- uses: master_last_lines, master_owners, merge_customer_master
WITH merged_owners AS (
    SELECT mobile_number, max(customer_id) AS customer_id
    FROM merge_customer_master
    WHERE mobile_number <> ''
    GROUP BY ALL
)
SELECT
    order_id, mobile_number, total_amount,
    o.customer_id AS old_customer_id,
    n.customer_id AS new_customer_id,
    CASE WHEN n.customer_id IS NULL THEN 'lost' WHEN o.customer_id IS NULL THEN 'gained' ELSE 'moved' END AS change
FROM master_last_lines
LEFT JOIN master_owners o USING (mobile_number)
LEFT JOIN merged_owners n USING (mobile_number)
WHERE o.customer_id IS DISTINCT FROM n.customer_id
