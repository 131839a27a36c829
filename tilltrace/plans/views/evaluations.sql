-- Every evaluation of the three alert rules.
WITH watched AS (
    SELECT *, if(metric = 'zookeeper_maxrequestlatency', 20, 10) AS threshold
    FROM samples
    WHERE metric IN ('zookeeper_outstandingrequests', 'zookeeper_avgrequestlatency', 'zookeeper_maxrequestlatency')
), due AS (
    SELECT DISTINCT metric, series, threshold, date_trunc('minute', ts) + to_minutes(ahead) AS eval_ts
    FROM watched, range(1, 61) minutes(ahead)
)
SELECT d.metric, d.series, eval_ts, avg(value) AS mean_value,
       CASE WHEN count(value) = 0 THEN 'no_data' WHEN avg(value) > max(d.threshold) THEN 'alerting' ELSE 'ok' END
       AS state
FROM due d
LEFT JOIN watched w
       ON w.metric = d.metric AND w.series = d.series AND ts >= eval_ts - INTERVAL 5 MINUTE AND ts < eval_ts
WHERE eval_ts <= (SELECT max(ts) + INTERVAL 1 MINUTE FROM watched)
GROUP BY ALL
