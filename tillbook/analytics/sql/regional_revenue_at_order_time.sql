-- uses: customer_history, merge_order_master
WITH last_lines AS (FROM merge_order_master QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)),
credited AS (
    SELECT order_date_time, total_amount, region
    FROM last_lines JOIN customer_history USING (mobile_number)
    WHERE mobile_number <> ''
        AND coalesce(valid_from <= order_date_time::DATE, true)
        AND coalesce(valid_to > order_date_time::DATE, true)
    QUALIFY customer_id = max(customer_id) OVER (PARTITION BY order_id)
)
SELECT
    strftime(order_date_time, '%Y-%m') AS month, region, count(*) AS orders_count,
    sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS revenue
FROM credited
GROUP BY ALL
