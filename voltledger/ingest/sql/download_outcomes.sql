-- uses: page_contents
WITH complete AS (
    SELECT download_id, count(*) AS pages, sum(len(entries))::BIGINT AS lines
    FROM page_contents
    JOIN (SELECT download_id, min(page_no) AS last_page FROM page_contents
          WHERE is_last AND page_no >= 1 GROUP BY download_id) USING (download_id)
    WHERE page_no BETWEEN 1 AND last_page
    GROUP BY download_id, last_page
    HAVING count(*) = last_page
)
SELECT download_id, site, start_date, end_date, file_name, started_at,
       CASE WHEN pages IS NULL THEN 'failed'
            WHEN row_number() OVER (PARTITION BY site, file_name
                                    ORDER BY pages IS NULL, started_at DESC, download_id DESC) = 1
            THEN 'landed' ELSE 'superseded' END AS outcome,
       pages, lines
FROM downloads LEFT JOIN complete USING (download_id)
