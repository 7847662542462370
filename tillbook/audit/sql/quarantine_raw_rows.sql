-- uses: blanked_customers, blanked_lines, typed_lines
FROM (
    SELECT
        'customer' AS entity, seq, r.batch_date,
        CASE WHEN b.customer_id IS NULL THEN 'missing_id' WHEN b.mobile_number IS NULL THEN 'missing_mobile' END
            AS reason,
        r.customer_id AS record_id, r.mobile_number, NULL AS order_date_time
    FROM raw_customers r JOIN blanked_customers b USING (seq)
    UNION ALL
    SELECT
        'order_line', seq, r.batch_date,
        CASE
            WHEN b.order_id IS NULL THEN 'missing_id'
            WHEN b.mobile_number IS NULL THEN 'missing_mobile'
            WHEN b.order_date_time IS NULL THEN 'missing_time'
            WHEN t.order_date_time IS NULL THEN 'bad_time'
        END,
        r.order_id, r.mobile_number, r.order_date_time
    FROM raw_order_lines r JOIN blanked_lines b USING (seq) JOIN typed_lines t USING (seq)
)
WHERE reason IS NOT NULL
