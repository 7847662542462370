-- The columns of repeat_purchase_model that do not depend on the model.
SELECT
    customer_id,
    count(*) FILTER (order_date_time < DATE '2024-09-01') AS prior_orders,
    bool_or(order_date_time >= DATE '2024-09-01' AND order_date_time < DATE '2024-10-01') AS ordered
FROM warehouse_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING prior_orders > 0
