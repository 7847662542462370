-- uses: mobile_activity
SELECT * FROM mobile_activity ORDER BY revenue DESC, mobile_number NULLS FIRST
