-- uses: tidied_customers
SELECT seq, batch_date, customer_id, customer_name, mobile_number, region, loyalty_tier FROM tidied_customers
