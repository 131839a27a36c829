SELECT r.seq, r.user_id, r.request_id, r.flow, r.ts, max(door.ts) FILTER (door.flow = 'logout') AS logout_ts
FROM requests r
LEFT JOIN (SELECT * FROM requests WHERE flow IN ('login', 'logout') AND status = 'Valid') door
       ON door.user_id = r.user_id AND (door.ts, door.seq) < (r.ts, r.seq)
WHERE r.flow NOT IN ('login', 'logout')
GROUP BY ALL
HAVING last(door.flow ORDER BY door.ts, door.seq) IS DISTINCT FROM 'login'
