-- Every raw customer row with its values normalised.
-- uses: blanked_customers
SELECT
    seq,
    batch_date,
    customer_id,
    regexp_replace(mobile_number, '\P{Nd}', '', 'g') AS mobile_number,
    nullif(array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(COLUMNS('customer_name|region'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), ''),
    loyalty_tier
FROM blanked_customers
