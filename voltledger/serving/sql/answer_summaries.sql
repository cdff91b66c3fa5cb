-- uses: range_summaries
SELECT * FROM range_summaries WHERE request_id IS NOT NULL
