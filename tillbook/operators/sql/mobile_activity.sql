-- The orders and revenue behind each mobile in the line master.
SELECT mobile_number, count(*) AS order_count, sum(total)::DECIMAL(28, 2) AS revenue, max(latest) AS last_order_time
FROM (
    SELECT mobile_number, order_id, max(coalesce(total_amount, 0)) AS total, max(order_date_time) AS latest
    FROM master_order_lines
    GROUP BY ALL
)
GROUP BY ALL
