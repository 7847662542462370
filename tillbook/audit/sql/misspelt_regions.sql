-- DuckDB's levenshtein counts bytes, so edits of one code point are spelt out.
-- uses: merge_customer_master
WITH regions AS (
    SELECT region, length(region) AS size, count(*) AS customers
    FROM merge_customer_master
    WHERE region <> ''
    GROUP BY region
)
SELECT a.region, a.customers, b.region AS suggested_region, b.customers AS suggested_customers
FROM regions a JOIN regions b ON b.customers >= 4 * a.customers AND abs(a.size - b.size) <= 1
WHERE list_bool_or(list_transform(range(greatest(a.size, b.size)), lambda kept:
    left(a.region, kept) = left(b.region, kept)
    AND right(a.region, greatest(a.size, b.size) - kept - 1) = right(b.region, greatest(a.size, b.size) - kept - 1)))
QUALIFY row_number() OVER (PARTITION BY a.region ORDER BY b.customers DESC, b.region) = 1
