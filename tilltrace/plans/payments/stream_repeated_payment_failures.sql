SELECT user_id, order_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       count(*) AS n_failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT * FROM records WHERE action = 'PaymentReq' QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id)
)
SEMI JOIN (
    SELECT * FROM records WHERE action = 'PaymentCredentialsRep' AND status = 'Invalid'
) USING (user_id, request_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING n_failures >= 2
