-- Every raw order line with its values typed; those that do not parse are null.
-- uses: blanked_lines
SELECT
    seq,
    batch_date,
    order_id,
    regexp_replace(mobile_number, '\P{Nd}', '', 'g') AS mobile_number,
    CASE WHEN regexp_full_match(
            order_date_time,
            ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)? *')
            AND ltrim(order_date_time) NOT LIKE '0000%'
        THEN try_cast(regexp_extract(order_date_time, '\d{4}-\d\d-\d\d([T ][\d:]+(\.\d{1,6})?)?') AS TIMESTAMP)
    END AS order_date_time,
    sku_id,
    CASE WHEN regexp_full_match(sku_count, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast(sku_count AS DECIMAL(18, 0)) AS INTEGER)
    END AS sku_count,
    CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(total_amount AS DECIMAL(18, 2))
    END AS total_amount,
    channel
FROM blanked_lines
