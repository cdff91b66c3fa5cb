-- Each session's first valid copy, with the line that it stands on.
-- uses: validated_lines
SELECT * EXCLUDE (reason, file_name, line_no), file_name, line_no
FROM validated_lines
WHERE reason = ''
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY site, file_name, line_no) = 1
