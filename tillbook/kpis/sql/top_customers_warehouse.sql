SELECT warehouse_customers.*, sum(total_amount)::DOUBLE AS total_spend
FROM warehouse_customers JOIN warehouse_orders USING (customer_id)
WHERE order_date_time >= TIMESTAMP '2024-09-01 09:30:00'
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, customer_id
LIMIT 10
