SELECT seq, user_id, ts,
       (SELECT count(*) FROM records f
        WHERE f.user_id = l.user_id AND f.action = 'LoginRep' AND f.status IS DISTINCT FROM 'Valid'
          AND (f.ts, f.seq) < (l.ts, l.seq) AND f.ts >= l.ts - INTERVAL 30 SECOND) AS n_failures,
       (SELECT count(DISTINCT request_id) FROM records p
        WHERE p.user_id = l.user_id AND p.action = 'PaymentReq'
          AND p.ts BETWEEN l.ts AND l.ts + INTERVAL 15 MINUTE) AS n_payments
FROM records l
WHERE action = 'LoginRep' AND status = 'Valid' AND n_failures > 3
