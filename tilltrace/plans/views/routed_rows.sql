-- The rows that the raw log yields for the five result topics.
SELECT topic, seq, id, date_trunc('second', ts) AS time, log, spent
FROM (
    SELECT 'request_trace' AS topic, seq, request_id AS id, ts, action AS log, NULL::BIGINT AS spent
    FROM messages
    UNION ALL
    SELECT 'user_trace', seq, user_id, ts, action, NULL FROM messages
    UNION ALL
    SELECT 'online_user', seq, user_id, ts, NULL, NULL FROM messages WHERE action = 'LoginReq'
    UNION ALL
    SELECT 'failed_login', seq, user_id, ts, NULL, NULL
    FROM messages
    WHERE action = 'LoginRep' AND status = 'Invalid'
    UNION ALL
    SELECT 'users_spend_time_online', o.seq, o.user_id, o.ts, NULL, date_diff('second', i.ts, o.ts)
    FROM (SELECT * FROM messages WHERE action = 'LogoutReq') o
    ASOF JOIN (SELECT * FROM messages WHERE action = 'LoginReq') i ON i.user_id = o.user_id AND o.seq > i.seq
)
