-- uses: clean_customers
SELECT * FROM master_customers UNION ALL BY NAME SELECT * FROM clean_customers
