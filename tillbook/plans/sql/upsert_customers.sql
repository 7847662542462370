WITH compared AS (
    SELECT m.*, w.customer_id IS NULL AS is_new, concat_ws(',',
        CASE WHEN m.customer_name IS DISTINCT FROM w.customer_name THEN 'customer_name' END,
        CASE WHEN m.mobile_number IS DISTINCT FROM w.mobile_number THEN 'mobile_number' END,
        CASE WHEN m.region IS DISTINCT FROM w.region THEN 'region' END) AS differing
    FROM master_customers m LEFT JOIN warehouse_customers w ON w.customer_id = m.customer_id
)
SELECT
    * EXCLUDE (is_new, differing),
    CASE WHEN is_new THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'updated' END AS action,
    CASE WHEN NOT is_new THEN nullif(differing, '') END AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', NULL FROM warehouse_customers ANTI JOIN master_customers USING (customer_id)
