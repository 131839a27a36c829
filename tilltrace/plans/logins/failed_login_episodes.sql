WITH alarms AS (
    SELECT user_id, date_trunc('second', ts) + to_seconds(ahead) AS alarm_ts, count(*) AS n_failures
    FROM records, range(1, 31) seconds(ahead)
    WHERE server_name = 'Login' AND action = 'LoginRep' AND status IS DISTINCT FROM 'Valid'
    GROUP BY ALL
    HAVING n_failures > 3
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY run) AS episode_no,
       min(alarm_ts) AS first_alarm, max(alarm_ts) AS last_alarm, max(n_failures) AS peak_failures
FROM (SELECT *, epoch(alarm_ts) - row_number() OVER (PARTITION BY user_id ORDER BY alarm_ts) AS run FROM alarms)
GROUP BY user_id, run
