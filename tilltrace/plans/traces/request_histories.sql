SELECT request_id, string_agg(action, '>' ORDER BY ts, seq) AS path, count(*) AS n_records,
       count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM records
GROUP BY request_id
