WITH openings AS (
    SELECT user_id, request_id, flow, min(seq) AS seq, arg_min(ts, seq) AS ts
    FROM steps
    WHERE step = 0
    GROUP BY ALL
)
SELECT *
FROM openings o
WHERE ts < (SELECT max(ts) - INTERVAL 30 SECOND FROM records) AND NOT EXISTS (
    SELECT 1 FROM steps r
    WHERE r.user_id = o.user_id AND r.request_id = o.request_id AND r.flow = o.flow AND r.status IS NOT NULL
      AND r.ts BETWEEN o.ts - INTERVAL 30 SECOND AND o.ts + INTERVAL 30 SECOND
)
