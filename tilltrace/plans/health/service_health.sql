SELECT date_trunc('hour', ts) AS hour_start, flow, count(*) AS n_requests,
       count(*) FILTER (status = 'Invalid') AS n_failed, count(*) FILTER (status IS NULL) AS n_unanswered,
       n_failed / n_requests AS error_rate, max(epoch_us(end_ts) - epoch_us(ts)) AS max_latency_micros
FROM requests
GROUP BY hour_start, flow
