WITH events AS (
    SELECT *, count(*) FILTER (event = 'Refund') OVER (
        PARTITION BY user_id, order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_refunds
    FROM order_events
), settled AS (
    SELECT *, count(*) FILTER (flow = 'payment') OVER spell AS n_paid,
           coalesce(sum(amount) FILTER (flow = 'payment') OVER spell, 0) AS paid
    FROM events
    WINDOW spell AS (PARTITION BY user_id, order_id, n_refunds)
), days AS (
    SELECT ts::DATE AS log_date,
           count(*) FILTER (event = 'Reserve') AS n_reservations,
           count(*) FILTER (event = 'Paid') AS n_purchases,
           count(*) FILTER (event = 'Refund' AND n_paid = 0) AS n_cancellations,
           count(*) FILTER (event = 'Refund' AND n_paid > 0) AS n_returns,
           coalesce(sum(amount) FILTER (flow = 'payment'), 0)::BIGINT AS taken,
           coalesce(sum(paid) FILTER (event = 'Refund'), 0)::BIGINT AS given_back
    FROM settled
    GROUP BY ALL
)
SELECT *, (sum(taken - given_back) OVER (ORDER BY log_date))::BIGINT AS balance FROM days
