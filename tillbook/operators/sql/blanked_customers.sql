-- Raw customers with null tokens read as null.
SELECT
    seq,
    batch_date,
    CASE WHEN COLUMNS(* EXCLUDE (seq, batch_date)) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN COLUMNS(* EXCLUDE (seq, batch_date)) END
FROM raw_customers
