-- uses: clean_orders
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, NULL::VARCHAR AS customer_id
FROM clean_orders
