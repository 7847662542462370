-- uses: trailing_windows
SELECT report_date, region, count(*) AS orders_count, count(DISTINCT customer_id) AS approx_customers
FROM trailing_windows
GROUP BY ALL
