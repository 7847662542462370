-- uses: merge_customer_master, merge_order_master
SELECT region, sum(order_total)::DOUBLE AS revenue
FROM (
    SELECT order_id, customer_id, region, max(coalesce(total_amount, 0)) AS order_total
    FROM merge_order_master JOIN merge_customer_master USING (mobile_number)
    WHERE mobile_number <> ''
    GROUP BY ALL
)
GROUP BY region
