WITH waiting AS (
    SELECT series, minute_start, o.value AS stuck_offset, l.value AS lag,
           (minute_start - INTERVAL 1 MINUTE, o.value) IS DISTINCT FROM
               lag((minute_start, o.value)) OVER (PARTITION BY series ORDER BY minute_start) AS starts_run
    FROM minute_values o JOIN minute_values l USING (series, minute_start)
    WHERE o.metric = 'kafka_consumergroup_group_offset' AND l.metric = 'kafka_consumergroup_group_lag'
      AND l.value > 0
)
SELECT series, min(minute_start) AS first_minute, max(minute_start) AS last_minute, count(*) AS n_minutes,
       stuck_offset, max(lag) AS max_lag
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY series ORDER BY minute_start) AS run FROM waiting)
GROUP BY series, run, stuck_offset
HAVING n_minutes >= 5
