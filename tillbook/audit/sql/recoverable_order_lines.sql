-- uses: typed_lines
WITH reread AS (
    SELECT t.* REPLACE (
        try_strptime(trim(r.order_date_time), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS order_date_time)
    FROM typed_lines t JOIN raw_order_lines r USING (seq)
    WHERE regexp_full_match(r.order_date_time, ' *\d\d/\d\d/\d{4}( \d\d:\d\d(:\d\d)?)? *')
)
SELECT min(seq) AS seq, * EXCLUDE (seq)
FROM reread
WHERE order_id IS NOT NULL AND mobile_number IS NOT NULL AND order_date_time IS NOT NULL
GROUP BY ALL
