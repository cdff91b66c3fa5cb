-- uses: range_summaries
SELECT * EXCLUDE (request_id, range_start, range_end) FROM range_summaries WHERE request_id IS NULL
