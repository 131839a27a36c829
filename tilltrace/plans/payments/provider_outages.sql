SELECT provider, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_failed, count(DISTINCT user_id) AS n_users, last(next_ts ORDER BY ts, seq) AS recovered_ts
FROM (
    SELECT *, count(*) FILTER (status = 'Valid') OVER history AS run, lead(ts) OVER history AS next_ts
    FROM requests
    WHERE flow = 'payment' AND provider IS NOT NULL AND status IS NOT NULL
    WINDOW history AS (PARTITION BY provider ORDER BY ts, seq)
)
WHERE status = 'Invalid'
GROUP BY provider, run
HAVING n_failed >= 5
