SELECT
    l.order_id,
    c.customer_id,
    max(l.order_date_time) AS order_date_time,
    max(coalesce(l.total_amount, 0)) AS order_total,
    c.region
FROM master_order_lines l
LEFT JOIN master_customers c ON c.mobile_number = nullif(l.mobile_number, '')
GROUP BY ALL
