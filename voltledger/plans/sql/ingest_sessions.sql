-- uses: kept_lines
SELECT * EXCLUDE (file_name, line_no) FROM kept_lines
