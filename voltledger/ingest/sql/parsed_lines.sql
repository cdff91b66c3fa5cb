-- Every non-blank line of a finished file, typed, with whether it could be read.
WITH documents AS (
    SELECT site, file_name, line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM raw_lines
    WHERE ends_with(file_name, '.jsonl') AND regexp_matches(line, '\S')
),
dated AS (
    SELECT *, list_transform(entries, lambda entry: CASE
               WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN NULL
               WHEN coalesce(entry ->> 'modifiedAt', '') = '' THEN TIMESTAMP '-infinity'
               ELSE try_strptime(entry ->> 'modifiedAt', '%a, %d %b %Y %H:%M:%S GMT') END) AS edits
    FROM (SELECT *, coalesce(json_extract(doc, '$.userInputs[*]'), []) AS entries FROM documents)
),
texts AS (
    SELECT *,
           [doc ->> 'connectionTime', doc ->> 'disconnectTime', doc ->> 'doneChargingTime',
            latest ->> 'requestedDeparture'] AS time_texts,
           [doc ->> 'kWhDelivered', latest ->> 'kWhRequested', latest ->> 'milesRequested',
            latest ->> 'WhPerMile', latest ->> 'minutesAvailable'] AS number_texts,
           list_filter(
               ['sessionID', 'stationID', 'connectionTime', 'disconnectTime', 'kWhDelivered',
                   'timezone'],
               lambda field: coalesce(doc ->> field, '') = '') AS missing
    FROM (SELECT *, entries[list_position(edits, list_max(edits))] AS latest FROM dated)
),
typed AS (
    SELECT *,
           list_transform(time_texts, lambda text:
               timezone('UTC', try_strptime(text, '%a, %d %b %Y %H:%M:%S GMT'))) AS times,
           list_transform(number_texts, lambda text: try_cast(text AS DOUBLE)) AS numbers
    FROM texts
)
SELECT file_name, line_no, doc ->> 'sessionID' AS session_id, site, doc ->> 'siteID' AS site_id,
       doc ->> 'clusterID' AS cluster_id, doc ->> 'stationID' AS station_id,
       doc ->> 'spaceID' AS space_id, nullif(doc ->> 'userID', '') AS user_id,
       doc ->> 'timezone' AS timezone, times[1] AS connection_time, times[2] AS disconnect_time,
       times[3] AS done_charging_time, numbers[1] AS kwh_delivered, numbers[2] AS kwh_requested,
       numbers[3] AS miles_requested, numbers[4] AS wh_per_mile, numbers[5] AS minutes_available,
       times[4] AS requested_departure,
       CASE WHEN len(json_keys(latest)) > 0
            THEN coalesce((latest ->> 'paymentRequired') = 'true', false) END AS payment_required,
       len(entries) AS user_input_count,
       {
           'entries': entries,
           'edits': edits,
           'missing': CASE WHEN doc IS NOT NULL THEN nullif(array_to_string(missing, ', '), '') END,
           'readable': len(missing) = 0
               AND coalesce(json_type(doc, '$.userInputs'), 'NULL') IN ('NULL', 'ARRAY')
               AND list_count(edits) = len(entries)
               AND list_count(times) = len(list_filter(time_texts, lambda text: text != ''))
               AND list_count(numbers) = list_count(number_texts)
       } AS parsing
FROM typed
