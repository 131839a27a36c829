SELECT user_id, request_id, f.ts, order_id, provider, amount
FROM (
    SELECT user_id, request_id, arg_min(ts, seq) AS ts
    FROM records
    WHERE action = 'PaymentCredentialsRep' AND status = 'Invalid'
    GROUP BY ALL
) f
LEFT JOIN (
    SELECT * FROM records WHERE action = 'PaymentReq' QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id)
) USING (user_id, request_id)
