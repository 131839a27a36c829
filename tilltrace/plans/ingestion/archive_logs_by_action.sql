SELECT action, count(*) AS n_records, count(DISTINCT user_id) AS n_users,
       min(ts) AS first_ts, max(ts) AS last_ts, count(data) AS n_with_data
FROM messages
GROUP BY action
