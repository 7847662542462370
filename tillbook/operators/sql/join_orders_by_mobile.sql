SELECT l.*, c.customer_id, c.region
FROM master_order_lines l LEFT JOIN master_customers c ON c.mobile_number = nullif(l.mobile_number, '')
