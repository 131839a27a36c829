SELECT user_id, order_id,
       CASE WHEN n_charges > 1 THEN 'charged_twice'
            WHEN n_charges = 1 AND n_marks = 0 THEN 'charged_not_marked'
            WHEN n_charges = 0 AND n_marks > 0 THEN 'marked_not_charged' END AS problem,
       n_charges, charged, n_marks, refunded
FROM (
    SELECT user_id, order_id, count(*) FILTER (event = 'Payment') AS n_charges,
           coalesce(sum(amount) FILTER (event = 'Payment'), 0)::BIGINT AS charged,
           count(*) FILTER (event = 'Paid') AS n_marks, count(*) FILTER (event = 'Refund') > 0 AS refunded
    FROM order_events
    GROUP BY ALL
)
WHERE problem IS NOT NULL
