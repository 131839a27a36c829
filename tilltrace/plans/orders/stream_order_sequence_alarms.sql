WITH asked AS (
    SELECT * FROM records
    WHERE action = 'OrderActionReq'
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id)
), effects AS (
    SELECT min(greatest(a.seq, r.seq)) AS effect_seq, user_id, a.order_id, request_id, a.ts, a.order_action
    FROM asked a JOIN records r USING (user_id, request_id)
    WHERE a.order_id IS NOT NULL AND r.action = 'OrderActionDbRep' AND r.status = 'Valid'
    GROUP BY ALL
), purchases AS (
    SELECT *, count(*) FILTER (order_action = 'Refund') OVER history AS n_refunds,
           count(*) FILTER (order_action = 'Reserve') OVER history AS n_reservations
    FROM effects
    WINDOW history AS (PARTITION BY user_id, order_id ORDER BY effect_seq)
    QUALIFY order_action = 'Paid'
)
SELECT effect_seq, 'paid_after_refund' AS alarm, user_id, order_id, request_id, ts
FROM purchases
WHERE n_refunds > 0
UNION ALL
SELECT effect_seq, 'paid_before_reserve', user_id, order_id, request_id, ts
FROM purchases
WHERE n_reservations = 0
