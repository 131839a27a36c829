SELECT namespace, cluster_name, consumer_group, minute_start, max(value) AS max_lag_seconds, count(*) AS n_series
FROM minute_values
WHERE metric = 'kafka_consumergroup_group_lag_seconds'
GROUP BY ALL
