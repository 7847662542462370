-- uses: clean_orders
WITH credits AS (
    SELECT customer_id, order_id, min(coalesce(batch_date, DATE '0001-01-01')) AS since
    FROM (FROM master_order_lines UNION ALL BY NAME FROM clean_orders) JOIN master_customers USING (mobile_number)
    WHERE mobile_number <> ''
    GROUP BY ALL
)
SELECT
    customer_id,
    count(*) FILTER (since = DATE '0001-01-01') AS prior_orders,
    list(since ORDER BY since)[2] AS repeat_since
FROM credits
GROUP BY customer_id
HAVING prior_orders < 2 AND count(*) >= 2
