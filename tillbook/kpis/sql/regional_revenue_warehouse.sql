SELECT region, sum(total_amount)::DOUBLE AS revenue
FROM warehouse_customers JOIN warehouse_orders USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, region NULLS FIRST
