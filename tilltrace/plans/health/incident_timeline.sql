SELECT w.*, count(seq) AS n_replies, count(*) FILTER (status = 'Invalid') AS n_invalid,
       count(DISTINCT user_id) FILTER (status = 'Invalid') AS n_users_hit,
       n_invalid / nullif(n_replies, 0) AS error_rate
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))) AS window_start,
           max(value) FILTER (isfinite(value) AND metric = 'kafka_consumergroup_group_max_lag_seconds')
           AS max_lag_seconds,
           max(value) FILTER (isfinite(value) AND metric = 'zookeeper_maxrequestlatency') AS max_latency
    FROM metric_samples
    GROUP BY ALL
) w
LEFT JOIN records ON time_bucket(INTERVAL 5 MINUTE, ts) = window_start AND status IN ('Valid', 'Invalid')
GROUP BY window_start, max_lag_seconds, max_latency
