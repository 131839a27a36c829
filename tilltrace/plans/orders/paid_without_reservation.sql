SELECT seq, user_id, order_id, request_id, ts
FROM order_events p
WHERE event = 'Paid' AND NOT EXISTS (
    SELECT 1 FROM order_events r
    WHERE r.event = 'Reserve' AND r.user_id = p.user_id AND r.order_id = p.order_id
      AND (r.ts, r.seq) < (p.ts, p.seq)
)
