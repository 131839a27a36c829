SELECT metric, series, minute_start, value
FROM minute_values
WHERE job = 'consumer' AND regexp_matches(metric,
        '(records_lag_avg|records_lead|fetch_size_avg|fetch_throttle_time_(avg|max)|response_rate)$')
   OR regexp_matches(metric, '(fetch_latency_avg|connection_count|failed_authentication_rate)$')
   OR regexp_matches(metric, '(group_max_lag|group_max_lag_seconds|outstandingrequests|requestlatency)$')
