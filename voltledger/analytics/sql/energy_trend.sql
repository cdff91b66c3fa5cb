-- uses: site_directory, daily_site
WITH days AS (
    SELECT site, local_date, coalesce(sessions, 0) AS sessions, coalesce(energy_kwh, 0) AS energy_kwh
    FROM (SELECT site, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS local_date
          FROM site_directory)
    LEFT JOIN daily_site USING (site, local_date)
),
weeks AS (
    SELECT *, CASE WHEN row_number() OVER by_date > 6
                   THEN sum(energy_kwh) OVER (by_date ROWS 6 PRECEDING) END AS energy_7d_kwh
    FROM days WINDOW by_date AS (PARTITION BY site ORDER BY local_date)
)
SELECT *, energy_7d_kwh / nullif(lag(energy_7d_kwh, 7) OVER by_date, 0) AS week_ratio,
       sum(energy_kwh) OVER by_date AS running_kwh
FROM weeks WINDOW by_date AS (PARTITION BY site ORDER BY local_date)
