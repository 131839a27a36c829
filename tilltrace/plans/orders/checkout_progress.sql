WITH reserved AS (
    SELECT user_id, order_id, min({ts: ts, seq: seq}) AS reserved
    FROM order_events
    WHERE event = 'Reserve'
    GROUP BY ALL
), charged AS (
    SELECT user_id, order_id, min({ts: ts, seq: seq}) AS charged
    FROM order_events JOIN reserved r USING (user_id, order_id)
    WHERE event = 'Payment' AND {ts: ts, seq: seq} > r.reserved
    GROUP BY ALL
), paid AS (
    SELECT user_id, order_id, min(ts) AS paid_ts
    FROM order_events JOIN charged c USING (user_id, order_id)
    WHERE event = 'Paid' AND {ts: ts, seq: seq} > c.charged
    GROUP BY ALL
)
SELECT DISTINCT user_id, order_id,
       CASE WHEN paid_ts IS NOT NULL THEN 'paid'
            WHEN c.charged IS NOT NULL THEN 'payment'
            WHEN r.reserved IS NOT NULL THEN 'reserved'
            ELSE 'none' END AS stage,
       r.reserved.ts AS reserved_ts, c.charged.ts AS payment_ts, paid_ts
FROM requests
LEFT JOIN reserved r USING (user_id, order_id)
LEFT JOIN charged c USING (user_id, order_id)
LEFT JOIN paid USING (user_id, order_id)
WHERE flow IN ('order', 'payment') AND order_id IS NOT NULL
