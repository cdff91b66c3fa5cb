-- uses: kept_lines
SELECT site, timezone, count(*) AS sessions,
       timezone IN (SELECT name FROM pg_timezone_names()) AS is_known,
       rank() OVER (PARTITION BY site ORDER BY timezone) = 1 AS is_site_zone,
       first(file_name || ':' || line_no ORDER BY file_name, line_no) AS first_source
FROM kept_lines
GROUP BY site, timezone
