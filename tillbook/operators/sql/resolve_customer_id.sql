SELECT l.*, max(c.customer_id) AS customer_id
FROM master_order_lines l LEFT JOIN warehouse_customers c ON c.mobile_number = nullif(l.mobile_number, '')
GROUP BY ALL
