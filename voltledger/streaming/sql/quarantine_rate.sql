-- uses: parsed_lines, validated_lines
SELECT site, timezone('UTC', landed_at)::DATE AS landed_date, count(*) AS lines_read,
       count(*) FILTER (reason IS DISTINCT FROM '') AS quarantined,
       count(*) FILTER (reason IS NULL) AS unparseable, quarantined / lines_read AS quarantine_rate,
       lines_read >= 10 AND 5 * quarantined > lines_read AS alert
FROM parsed_lines JOIN raw_files USING (site, file_name) LEFT JOIN validated_lines
       USING (site, file_name, line_no)
GROUP BY site, landed_date
