-- uses: session_log
SELECT site, (number - 1) // 50 + 1 AS page_no, (number - 1) % 50 + 1 AS place,
       * EXCLUDE (site, number, own_cursor),
       CASE WHEN number % 50 = 0 AND number < count(*) OVER (PARTITION BY site)
           THEN own_cursor END AS next_cursor
FROM session_log
