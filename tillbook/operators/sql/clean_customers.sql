-- uses: tidied_customers
SELECT min(seq) AS seq, batch_date, customer_id, customer_name, mobile_number, region, loyalty_tier
FROM tidied_customers
WHERE customer_id IS NOT NULL AND mobile_number IS NOT NULL
GROUP BY ALL
