-- Each order's last line in the master.
SELECT * FROM master_order_lines
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
