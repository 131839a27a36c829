-- Each operation with its user's next one.
SELECT user_id, ts, flow, lead(flow) OVER history AS next_flow, lead(ts) OVER history AS next_ts
FROM steps
WHERE step = 0
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
