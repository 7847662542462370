SELECT * FROM warehouse_orders ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10
