-- The lines of the landed files. Their JSON may be spelled differently from the files'.
-- uses: download_outcomes, page_contents
SELECT site, file_name, row_number() OVER (PARTITION BY download_id ORDER BY page_no, place) AS line_no,
       download_id, entry ->> 'sessionID' AS session_id, coalesce(entry::VARCHAR, 'null') AS line
FROM (SELECT download_id, page_no, unnest(entries) AS entry, unnest(range(len(entries))) AS place
       FROM page_contents)
JOIN download_outcomes USING (download_id)
WHERE outcome = 'landed' AND page_no <= pages
