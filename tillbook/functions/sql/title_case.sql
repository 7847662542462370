SELECT
    customer_name AS value,
    array_to_string(list_transform(
        regexp_extract_all(customer_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS result,
    count(*) AS row_count
FROM raw_customers
GROUP BY customer_name
