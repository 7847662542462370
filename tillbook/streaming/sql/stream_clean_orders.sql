-- uses: clean_orders
SELECT * EXCLUDE (seq) FROM clean_orders
