-- uses: mobile_activity
SELECT * FROM mobile_activity ORDER BY mobile_number NULLS FIRST
