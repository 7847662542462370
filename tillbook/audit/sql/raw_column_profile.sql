-- uses: blanked_customers, blanked_lines
SELECT
    entity, batch_date, column_name,
    count(*) AS row_count,
    count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM (
    SELECT 'customer' AS entity, batch_date, column_name, value
    FROM blanked_customers UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (customer_id, customer_name, mobile_number, region, loyalty_tier))
    UNION ALL
    SELECT 'order_line', batch_date, column_name, value
    FROM blanked_lines UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, channel))
)
GROUP BY ALL
