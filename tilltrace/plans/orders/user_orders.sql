SELECT user_id, order_id, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(string_agg(order_action, '>' ORDER BY ts, seq) FILTER (flow = 'order' AND status = 'Valid'), '')
       AS actions,
       count(*) FILTER (flow = 'payment') AS n_payments,
       coalesce(sum(amount) FILTER (flow = 'payment' AND status = 'Valid'), 0)::BIGINT AS paid_amount
FROM requests
WHERE flow IN ('order', 'payment') AND order_id IS NOT NULL
GROUP BY ALL
