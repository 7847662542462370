-- uses: typed_lines
SELECT * FROM typed_lines
WHERE order_id IS NOT NULL AND mobile_number IS NOT NULL AND order_date_time IS NOT NULL
