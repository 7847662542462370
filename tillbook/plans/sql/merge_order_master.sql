-- uses: clean_orders
WITH survivors AS (
    FROM (FROM master_order_lines UNION ALL BY NAME FROM clean_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, sku_id ORDER BY batch_date DESC NULLS LAST, seq DESC, row_no DESC) = 1
)
SELECT
    order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, channel, batch_date,
    row_number() OVER (PARTITION BY order_id ORDER BY batch_date NULLS FIRST, seq, row_no) AS line_no
FROM survivors
