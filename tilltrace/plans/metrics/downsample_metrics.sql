SELECT metric, series, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n_samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS last_value, max(ts) AS last_ts
FROM samples
GROUP BY ALL
