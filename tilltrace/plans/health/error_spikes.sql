WITH hours AS (
    SELECT flow, date_trunc('hour', ts) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (status = 'Invalid') AS n_failed
    FROM requests
    GROUP BY ALL
), compared AS (
    SELECT h.*, sum(b.n_requests)::BIGINT AS base_requests, sum(b.n_failed)::BIGINT AS base_failed
    FROM hours h
    JOIN hours b ON b.flow = h.flow AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT *, n_failed / n_requests AS error_rate
FROM compared
WHERE n_failed >= 5 AND n_failed * base_requests > 2 * base_failed * n_requests
