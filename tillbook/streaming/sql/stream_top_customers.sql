-- uses: merge_order_master
WITH entries AS (
    SELECT
        customer_id,
        max(order_date_time) AS latest,
        max(coalesce(total_amount, 0)) AS order_total,
        (SELECT max(batch_date) + 1 - 30 + TIME '09:30:00' FROM raw_order_lines) AS cutoff
    FROM merge_order_master JOIN master_customers USING (mobile_number)
    WHERE mobile_number <> ''
    GROUP BY order_id, customer_id
)
SELECT
    (row_number() OVER (ORDER BY sum(order_total) DESC, customer_id))::INTEGER AS position,
    customer_id,
    sum(order_total)::DOUBLE AS total_spend,
    cutoff
FROM entries
WHERE latest >= cutoff
GROUP BY customer_id, cutoff
QUALIFY position <= 10
