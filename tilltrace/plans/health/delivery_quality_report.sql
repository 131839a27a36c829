SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       count(delay) FILTER (json_type(body, '$.commonData.userId') = 'OBJECT') AS n_wrapped,
       count(delay) FILTER (resent) AS n_resent, count(*) FILTER (delay > 60000000) AS n_late,
       quantile_disc(delay, 0.5) AS median_delay_micros, max(delay) AS max_delay_micros
FROM (
    SELECT *, seq > min(seq) OVER (PARTITION BY raw) AS resent,
           CASE WHEN well_formed THEN epoch_us(received_at) - epoch_us(ts) END AS delay
    FROM parsed_messages
)
GROUP BY hour_start
