SELECT mobile_number AS value, regexp_replace(value, '\P{Nd}', '', 'g') AS result, count(*) AS row_count
FROM raw_order_lines
GROUP BY ALL
