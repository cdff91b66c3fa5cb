-- The quarantine without the free text on why a line could not be read.
-- uses: parsed_lines, validated_lines
SELECT site, file_name || ':' || line_no AS source, j.session_id,
       coalesce(j.reason, 'unparseable') AS reason, parsing.missing AS missing_fields
FROM parsed_lines LEFT JOIN validated_lines j USING (site, file_name, line_no)
WHERE j.reason IS DISTINCT FROM ''
