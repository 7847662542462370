-- uses: clean_customers
WITH RECURSIVE holdings AS (
    SELECT customer_id, nullif(mobile_number, '') AS mobile FROM master_customers
    UNION SELECT customer_id, nullif(mobile_number, '') FROM warehouse_customers
    UNION SELECT customer_id, nullif(mobile_number, '') FROM clean_customers
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN holdings a ON a.customer_id = reach.reached JOIN holdings b ON b.mobile = a.mobile
),
members AS (SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_customers, count(DISTINCT mobile) AS cluster_mobiles
    FROM members JOIN holdings USING (customer_id)
    GROUP BY ALL
)
FROM members JOIN sizes USING (cluster_id)
