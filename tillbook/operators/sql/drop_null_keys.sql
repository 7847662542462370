-- uses: blanked_customers
SELECT * FROM blanked_customers WHERE customer_id IS NOT NULL AND mobile_number IS NOT NULL
