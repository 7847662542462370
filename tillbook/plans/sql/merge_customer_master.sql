-- uses: clean_customers
SELECT customer_id, customer_name, mobile_number, region, loyalty_tier, batch_date
FROM (FROM master_customers UNION ALL BY NAME FROM clean_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC NULLS LAST, seq DESC) = 1
