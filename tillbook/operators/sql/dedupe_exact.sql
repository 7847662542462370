SELECT min(seq) AS seq, * EXCLUDE (seq) FROM raw_order_lines GROUP BY ALL
