-- uses: daily_site
SELECT * FROM daily_site WHERE local_date BETWEEN DATE '2023-10-23' AND DATE '2024-03-15'
