-- DuckDB's levenshtein counts bytes, so edits of one code point are spelt out.
WITH named AS (SELECT *, customer_name AS n, length(customer_name) AS size FROM master_customers WHERE n <> '')
SELECT
    least(a.customer_id, b.customer_id) AS customer_id_a,
    greatest(a.customer_id, b.customer_id) AS customer_id_b,
    a.region,
    (a.n <> b.n)::INTEGER AS distance,
    coalesce(nullif(a.mobile_number, '') = b.mobile_number, false) AS same_mobile
FROM named a JOIN named b ON a.region = b.region AND b.size - a.size IN (0, 1)
WHERE CASE
    WHEN a.size > 4 AND left(a.n, 2) <> left(b.n, 2) AND right(a.n, 2) <> right(b.n, 2) THEN false
    WHEN a.size = b.size AND a.customer_id >= b.customer_id THEN false
    ELSE list_bool_or(list_transform(range(b.size), lambda kept:
        left(a.n, kept) = left(b.n, kept) AND right(a.n, b.size - kept - 1) = right(b.n, b.size - kept - 1)))
END
