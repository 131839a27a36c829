WITH confirmed AS (
    SELECT * FROM records a
    WHERE action IN ('OrderActionReq', 'PaymentReq') AND EXISTS (
        SELECT 1 FROM records r
        WHERE r.user_id = a.user_id AND r.request_id = a.request_id AND r.status = 'Valid'
          AND r.action = if(a.action = 'PaymentReq', 'PaymentCredentialsRep', 'OrderActionDbRep')
    )
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id, action) AND order_id IS NOT NULL
), matched AS (
    SELECT user_id, request_id, order_id, ts AS reserved_ts,
           (SELECT min(p.ts) FROM confirmed p
            WHERE p.action = 'PaymentReq' AND p.user_id = r.user_id AND p.order_id = r.order_id
              AND p.ts BETWEEN r.ts AND r.ts + INTERVAL 15 MINUTE) AS payment_ts
    FROM confirmed r
    WHERE action = 'OrderActionReq' AND order_action = 'Reserve'
)
SELECT *, CASE WHEN payment_ts IS NOT NULL THEN 'paid'
               WHEN reserved_ts + INTERVAL 15 MINUTE < (SELECT max(ts) FROM records) THEN 'expired'
               ELSE 'open' END AS outcome
FROM matched
