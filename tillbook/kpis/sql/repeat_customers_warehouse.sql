SELECT warehouse_customers.*, count(*) AS order_count
FROM warehouse_customers JOIN warehouse_orders USING (customer_id)
GROUP BY ALL
HAVING order_count > 1
ORDER BY order_count DESC, customer_id
