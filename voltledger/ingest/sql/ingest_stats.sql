-- uses: parsed_lines, validated_lines
SELECT (SELECT count(*) FROM raw_files WHERE ends_with(file_name, '.jsonl')) AS files,
       (SELECT count(*) FROM parsed_lines) AS lines_read,
       count(DISTINCT session_id) AS loaded,
       count(*) - count(DISTINCT session_id) AS duplicates,
       (SELECT count(*) FROM parsed_lines) - count(*) AS quarantined
FROM validated_lines
WHERE reason = ''
