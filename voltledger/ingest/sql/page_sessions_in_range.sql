-- uses: page_contents
WITH entries AS (
    SELECT *, try_strptime(entry ->> 'connectionTime', '%a, %d %b %Y %H:%M:%S GMT') AS connected
    FROM (SELECT download_id, page_no, unnest(entries) AS entry,
           unnest(range(len(entries))) + 1 AS item_no
          FROM page_contents)
)
SELECT download_id,
       row_number() OVER (PARTITION BY download_id ORDER BY connected, page_no, item_no) AS place,
       site, page_no::BIGINT AS page_no, item_no, entry ->> 'sessionID' AS session_id,
       entry ->> 'stationID' AS station_id, timezone('UTC', connected) AS connection_time
FROM entries JOIN downloads USING (download_id)
WHERE connected >= start_date AND connected < end_date
