WITH firsts AS (
    SELECT * FROM decoded
    WHERE action IN ('PaymentReq', 'OrderActionReq')
       OR action = 'PaymentCredentialsRep' AND status = 'Invalid'
       OR action = 'OrderActionDbRep' AND status = 'Valid'
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id, action)
), answered AS (
    SELECT q.*, greatest(q.seq, r.seq) AS effect_seq
    FROM firsts q JOIN firsts r USING (user_id, request_id, flow)
    WHERE q.order_id IS NOT NULL AND r.action LIKE '%Rep'
), purchases AS (
    SELECT *, count(*) FILTER (order_action = 'Refund') OVER history AS n_refunds,
           count(*) FILTER (order_action = 'Reserve') OVER history AS n_reservations
    FROM answered
    WINDOW history AS (PARTITION BY user_id, order_id ORDER BY effect_seq)
    QUALIFY order_action = 'Paid'
)
SELECT 'payment_failed' AS alarm, user_id, request_id AS id, ts FROM firsts WHERE action = 'PaymentCredentialsRep'
UNION ALL
SELECT 'payment_failed_repeatedly', user_id, order_id, time_bucket(INTERVAL 15 MINUTE, ts)
FROM answered WHERE action = 'PaymentReq' GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'paid_after_refund', user_id, request_id, ts FROM purchases WHERE n_refunds > 0
UNION ALL
SELECT 'paid_before_reserve', user_id, request_id, ts FROM purchases WHERE n_reservations = 0
UNION ALL
SELECT 'login_burst', user_id, 0, date_trunc('second', ts) - to_seconds(back)
FROM decoded, range(30) seconds(back)
WHERE server_name = 'Login' AND action = 'LoginRep' AND status IS DISTINCT FROM 'Valid'
GROUP BY ALL HAVING count(*) > 3
