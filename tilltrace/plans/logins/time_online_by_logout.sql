SELECT o.seq, o.user_id, date_trunc('second', o.ts) AS time, min(date_diff('second', i.ts, o.ts)) AS spent
FROM records o JOIN records i ON i.user_id = o.user_id AND (i.ts, i.seq) < (o.ts, o.seq)
WHERE o.action = 'LogoutReq' AND i.action = 'LoginReq'
GROUP BY ALL
