-- uses: order_level_files
SELECT * FROM order_level_files WHERE customer_id IS NOT NULL
