-- uses: master_owners
SELECT order_id, customer_id, count(*) AS line_count, max(total_amount) AS order_total
FROM master_order_lines LEFT JOIN master_owners USING (mobile_number)
GROUP BY ALL
