-- uses: mobile_activity
WITH shared AS (
    SELECT mobile_number, count(*) AS customer_count, count(DISTINCT region) AS region_count,
        max(customer_id) AS resolved_customer_id
    FROM master_customers
    WHERE mobile_number <> ''
    GROUP BY ALL
    HAVING customer_count > 1
)
SELECT
    shared.*,
    coalesce(a.order_count, 0) AS order_count,
    coalesce(a.revenue, 0) AS revenue,
    (coalesce(a.revenue, 0) * (customer_count - 1))::DECIMAL(28, 2) AS overcounted_revenue
FROM shared LEFT JOIN mobile_activity a USING (mobile_number)
