SELECT mobile_number, count(DISTINCT order_id) AS order_count FROM master_order_lines GROUP BY ALL
