SELECT ts::DATE AS log_date, coalesce(provider, 'unknown') AS provider, count(*) AS n_attempts,
       count(*) FILTER (status = 'Invalid') AS n_failed, n_failed / n_attempts AS failure_rate,
       coalesce(sum(amount) FILTER (status = 'Valid'), 0)::BIGINT AS collected,
       count(*) FILTER (status = 'Invalid' AND paid_later) AS n_recovered
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM order_events p
        WHERE p.event = 'Payment' AND p.user_id = r.user_id AND p.order_id = r.order_id
          AND (p.ts, p.seq) > (r.ts, r.seq)
    ) AS paid_later
    FROM requests r
    WHERE flow = 'payment'
)
GROUP BY 1, 2
