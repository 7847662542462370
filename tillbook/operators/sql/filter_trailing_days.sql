SELECT * FROM warehouse_orders WHERE order_date_time >= TIMESTAMP '2024-09-01 09:30:00'
