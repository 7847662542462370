-- Each matched order, once for every report date whose 30-day window holds it.
-- uses: matched_orders
SELECT day + age::INTEGER AS report_date, customer_id, region, total_amount
FROM matched_orders, range(30) ages (age)
WHERE report_date <= (SELECT max(day) FROM matched_orders)
