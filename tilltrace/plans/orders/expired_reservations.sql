SELECT r.seq, user_id, order_id, r.ts AS reserved_ts, deadline,
       min(p.ts) FILTER (p.ts > deadline) AS late_payment_ts
FROM (SELECT *, ts + INTERVAL 15 MINUTE AS deadline FROM order_events WHERE event = 'Reserve') r
LEFT JOIN (SELECT * FROM order_events WHERE event = 'Payment') p USING (user_id, order_id)
WHERE deadline < (SELECT max(ts) FROM records)
GROUP BY ALL
HAVING count(*) FILTER (p.ts BETWEEN r.ts AND deadline) = 0
