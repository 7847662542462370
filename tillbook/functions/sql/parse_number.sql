-- uses: typed_lines
SELECT raw.total_amount AS value, typed.total_amount AS result, count(*) AS row_count
FROM raw_order_lines raw JOIN typed_lines typed USING (seq)
GROUP BY ALL
