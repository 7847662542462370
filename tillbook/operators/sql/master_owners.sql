-- The one master customer that each mobile resolves to.
SELECT mobile_number, max(customer_id) AS customer_id
FROM master_customers
WHERE mobile_number <> ''
GROUP BY mobile_number
