SELECT user_id, order_id, order_action AS status, ts AS status_ts, seq AS status_seq
FROM order_events
WHERE flow = 'order' AND order_action IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, order_id ORDER BY ts DESC, seq DESC) = 1
