WITH ranges AS (
    SELECT site, file_name, try_cast(file_name[1:10] AS DATE) AS range_start,
           try_cast(file_name[12:21] AS DATE) AS range_end
    FROM raw_files
    WHERE regexp_matches(file_name, '^\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d') AND range_start < range_end
),
expected AS (
    SELECT site, unnest(range(min(range_start), (SELECT max(range_end) FROM ranges),
           INTERVAL 1 DAY))::DATE AS day
    FROM ranges GROUP BY site
),
uncovered AS (
    SELECT e.site, day, day - (row_number() OVER (PARTITION BY e.site ORDER BY day))::INT AS run
    FROM expected e ANTI JOIN ranges r
      ON r.site = e.site AND ends_with(file_name, '.jsonl') AND day >= range_start AND day < range_end
),
gaps AS (
    SELECT site, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*) AS gap_days
    FROM uncovered GROUP BY site, run
)
SELECT *,
       (SELECT count(*) FROM ranges r
        WHERE r.site = gaps.site AND ends_with(file_name, '.jsonl.part')
          AND range_start < gap_end AND range_end > gap_start) AS unfinished_files,
       strftime(gap_start, 'connectionTime>="%a, %d %b %Y 00:00:00 GMT"')
           || strftime(gap_end, ' and connectionTime<"%a, %d %b %Y 00:00:00 GMT"') AS source_filter
FROM gaps
