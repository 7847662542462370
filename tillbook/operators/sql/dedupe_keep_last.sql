-- uses: master_last_lines
SELECT * FROM master_last_lines
