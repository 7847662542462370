-- uses: merge_order_master
SELECT month, count(*) AS orders_count
FROM (SELECT strftime(max(order_date_time), '%Y-%m') AS month FROM merge_order_master GROUP BY order_id)
GROUP BY month
