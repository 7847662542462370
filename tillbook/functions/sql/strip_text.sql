SELECT
    customer_name AS value,
    regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS result,
    count(*) AS row_count
FROM raw_customers
GROUP BY ALL
