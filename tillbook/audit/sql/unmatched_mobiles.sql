-- uses: mobile_activity, master_owners
SELECT a.*, count(c.customer_id) AS candidate_count, max(c.customer_id) AS suggested_customer_id
FROM (FROM mobile_activity ANTI JOIN master_owners USING (mobile_number)) a
LEFT JOIN (FROM master_customers WHERE length(mobile_number) >= 10) c
    ON right(c.mobile_number, 10) = right(a.mobile_number, 10)
GROUP BY ALL
