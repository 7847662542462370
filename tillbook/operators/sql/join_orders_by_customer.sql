SELECT warehouse_orders.*, region FROM warehouse_orders JOIN warehouse_customers USING (customer_id)
