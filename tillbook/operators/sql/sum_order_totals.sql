-- uses: mobile_activity
SELECT mobile_number, revenue FROM mobile_activity
