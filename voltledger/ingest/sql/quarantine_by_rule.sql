-- uses: parsed_lines, validated_lines, kept_lines
WITH problems AS (
    SELECT site, file_name, line_no, session_id, unnest(string_split(reason, ';')) AS rule_name
    FROM validated_lines WHERE reason != ''
    UNION ALL
    SELECT site, file_name, line_no, NULL, 'unparseable' FROM parsed_lines WHERE NOT parsing.readable
)
SELECT site, rule_name, count(*) AS bad_lines, count(DISTINCT file_name) AS files,
       count(*) / any_value(site_lines) AS share_of_lines,
       count(*) FILTER (session_id IN (SELECT session_id FROM kept_lines)) AS recovered_lines,
       first(file_name || ':' || line_no ORDER BY file_name, line_no) AS first_source
FROM problems JOIN (SELECT site, count(*) AS site_lines FROM parsed_lines GROUP BY site) USING (site)
GROUP BY site, rule_name
