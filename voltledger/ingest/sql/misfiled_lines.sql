-- uses: validated_lines
WITH copies AS (
    SELECT *, count(DISTINCT session_id) OVER (PARTITION BY station_id, site) AS sessions,
           row_number() OVER (PARTITION BY session_id ORDER BY site, file_name, line_no) AS copy_no
    FROM validated_lines WHERE reason = ''
)
SELECT site, file_name || ':' || line_no AS source, session_id, station_id,
       first_value(site) OVER (PARTITION BY station_id ORDER BY sessions DESC, site) AS home_site,
       copy_no = 1 AS is_loaded
FROM copies
QUALIFY site != home_site
