WITH replies AS (
    SELECT * FROM steps QUALIFY seq = min(seq) OVER (PARTITION BY user_id, request_id, flow, step)
), calls AS (
    SELECT c.action, r.seq AS reply, r.status,
           regexp_replace(regexp_replace(regexp_replace(c.query_text, '''[^'']*''', '?', 'g'),
               '[0-9]+', '?', 'g'), '[ \t\r\n]+', ' ', 'g') AS shape,
           if(r.ts < c.ts, 0, epoch_us(r.ts) - epoch_us(c.ts)) AS wait
    FROM steps c
    LEFT JOIN replies r
           ON r.user_id = c.user_id AND r.request_id = c.request_id AND r.flow = c.flow AND r.step = c.step + 1
    WHERE c.query_text IS NOT NULL
)
SELECT action, shape, count(*) AS n_calls, count(reply) AS n_answered,
       count(*) FILTER (status = 'Invalid') AS n_failed, sum(wait)::BIGINT AS total_micros, max(wait) AS max_micros
FROM calls
GROUP BY ALL
