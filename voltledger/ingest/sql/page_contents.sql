-- Each page's first attempt that brought a JSON object.
SELECT download_id, page_no, coalesce(json_type(doc, '$._links.next'), 'NULL') = 'NULL' AS is_last,
       json_extract(doc, '$._items[*]') AS entries
FROM (
    SELECT download_id, page_no, arg_min(body, attempt)::JSON AS doc
    FROM download_pages
    WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    GROUP BY download_id, page_no
)
