WITH logins AS (
    SELECT user_id, ts::DATE AS log_date, min(ts::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM records
    WHERE action = 'LoginRep' AND status = 'Valid'
), cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM logins GROUP BY cohort_date
)
SELECT cohort_date, (log_date - cohort_date)::INT AS days_since, count(DISTINCT user_id) AS n_users,
       cohort_size, n_users / cohort_size AS retention
FROM logins JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_size
