WITH fits AS (
    SELECT series, hour_start, count(*) AS n_samples, max(ts) AS last_ts,
           regr_intercept(value, seconds) AS now, regr_slope(value, seconds) * 900 AS growth
    FROM (
        SELECT *, date_trunc('hour', ts) AS hour_start,
               (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY series, hour_start)) / 1e6 AS seconds
        FROM samples
        WHERE metric = 'kafka_consumergroup_group_max_lag_seconds'
    )
    GROUP BY ALL
)
SELECT series, hour_start, n_samples, last_ts, if(now < 0.001, 0, now) AS lag_now,
       if(now + growth < 0.001, 0, now + growth) AS lag_ahead
FROM fits
WHERE n_samples >= 3
