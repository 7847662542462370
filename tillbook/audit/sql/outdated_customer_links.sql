SELECT
    *,
    CASE WHEN owner_customer_id IS NULL THEN 'lost' WHEN stored_customer_id IS NULL THEN 'gained' ELSE 'moved' END
        AS change
FROM (
    SELECT
        order_id, mobile_number, total_amount,
        customer_id AS stored_customer_id,
        (SELECT max(c.customer_id) FROM warehouse_customers c WHERE c.mobile_number = nullif(o.mobile_number, ''))
            AS owner_customer_id
    FROM warehouse_orders o
)
WHERE stored_customer_id IS DISTINCT FROM owner_customer_id
