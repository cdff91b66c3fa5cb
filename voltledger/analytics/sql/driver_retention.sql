-- uses: session_facts
WITH activity AS (
    SELECT DISTINCT site, user_id,
           date_trunc('month', min(local_date) OVER (PARTITION BY site, user_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, local_date) AS months_since
    FROM session_facts WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT site, cohort_month, count(DISTINCT user_id) AS cohort_drivers,
           unnest(range(date_diff('month', cohort_month,
               (SELECT max(local_date) FROM session_facts)) + 1)) AS months_since
    FROM activity GROUP BY site, cohort_month
)
SELECT site, cohort_month, months_since, cohort_drivers, count(user_id) AS active_drivers,
       count(user_id) / cohort_drivers AS retention
FROM cohorts LEFT JOIN activity USING (site, cohort_month, months_since)
GROUP BY site, cohort_month, months_since, cohort_drivers
