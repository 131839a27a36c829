SELECT p.seq, user_id, order_id, max(r.ts) AS refund_ts, p.ts AS paid_ts
FROM order_events p JOIN order_events r USING (user_id, order_id)
WHERE p.event = 'Paid' AND r.event = 'Refund' AND (r.ts, r.seq) < (p.ts, p.seq)
GROUP BY ALL
