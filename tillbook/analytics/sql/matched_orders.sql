-- Warehouse orders with a known customer.
SELECT
    order_id, customer_id, region, order_date_time, total_amount,
    order_date_time::DATE AS day,
    strftime(order_date_time, '%Y-%m') AS month
FROM warehouse_orders JOIN warehouse_customers USING (customer_id)
