SELECT
    order_id, customer_id, order_date_time,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date_time, order_id) AS order_number,
    count(*) OVER month_up_to AS orders_30d,
    (sum(coalesce(total_amount, 0)) OVER month_up_to)::DECIMAL(28, 2) AS spend_30d
FROM warehouse_orders
WHERE customer_id IS NOT NULL AND order_date_time IS NOT NULL
WINDOW month_up_to AS (
    PARTITION BY customer_id ORDER BY order_date_time RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW)
