-- One row per request: its first record, and its outcome.
SELECT user_id, request_id, flow, ts, seq,
       max(ts) OVER request AS end_ts,
       count(*) OVER request AS n_records,
       min(CASE WHEN status IN ('Invalid', 'Valid') THEN status END) OVER request AS status,
       product_id, cart_action, order_id, order_action, provider, amount
FROM steps
WINDOW request AS (PARTITION BY user_id, request_id, flow)
QUALIFY row_number() OVER (request ORDER BY step, ts, seq) = 1
