SELECT log_date, flow, last_step, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date, flow) AS share
FROM (
    SELECT flow, min(ts)::DATE AS log_date, max(step) AS last_step, bool_or(status = 'Invalid') AS failed
    FROM steps
    GROUP BY user_id, request_id, flow
)
GROUP BY log_date, flow, last_step
