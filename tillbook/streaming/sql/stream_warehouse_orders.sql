-- uses: clean_orders
WITH incoming AS (
    FROM clean_orders
    WHERE length(order_id) <= 50 AND length(mobile_number) <= 20 AND coalesce(length(sku_id), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC, seq DESC) = 1
)
SELECT
    order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount,
    (SELECT max(customer_id) FROM warehouse_customers c WHERE c.mobile_number = nullif(l.mobile_number, ''))
        AS customer_id,
    batch_date
FROM incoming l
UNION ALL
SELECT *, NULL FROM warehouse_orders ANTI JOIN incoming USING (order_id)
