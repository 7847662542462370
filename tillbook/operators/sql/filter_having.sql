-- uses: count_distinct_orders
SELECT * FROM count_distinct_orders WHERE order_count > 1
