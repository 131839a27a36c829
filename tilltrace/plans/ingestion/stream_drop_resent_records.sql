SELECT seq, ts, user_id, request_id, action, status
FROM records
QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id, action, ts)
