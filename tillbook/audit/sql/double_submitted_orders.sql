WITH chained AS (
    SELECT
        order_id, mobile_number, order_date_time, total_amount,
        lag(order_id) OVER same AS previous_order_id,
        coalesce(order_date_time <= lag(order_date_time) OVER same + INTERVAL 600 SECONDS, false) AS follows
    FROM warehouse_orders
    WHERE order_date_time IS NOT NULL AND total_amount IS NOT NULL AND mobile_number <> ''
    WINDOW same AS (PARTITION BY mobile_number, total_amount ORDER BY order_date_time, order_id)
)
SELECT
    * EXCLUDE (follows),
    last_value(CASE WHEN NOT follows THEN order_id END IGNORE NULLS) OVER (
        PARTITION BY mobile_number, total_amount ORDER BY order_date_time, order_id) AS first_order_id
FROM chained
QUALIFY follows
