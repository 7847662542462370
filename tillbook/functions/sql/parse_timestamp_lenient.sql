-- uses: typed_lines
SELECT raw.order_date_time AS value, typed.order_date_time AS result, count(*) AS row_count
FROM raw_order_lines raw JOIN typed_lines typed USING (seq)
GROUP BY ALL
