SELECT user_id, request_id, flow, count(*) AS n_records, count(DISTINCT step) AS n_steps,
       count(DISTINCT path) AS n_files, min(ts) AS first_ts, max(ts) AS last_ts,
       min(status) FILTER (action LIKE '%Rep' AND status IN ('Invalid', 'Valid')) AS status
FROM dump_messages JOIN flow_steps USING (action)
GROUP BY ALL
