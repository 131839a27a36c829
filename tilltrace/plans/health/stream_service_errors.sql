SELECT date_trunc('minute', ts) AS minute_start, coalesce(server_name, 'unknown') AS server_name,
       count(*) AS n_records, count(*) FILTER (log_level = 'Error') AS n_error_level,
       count(*) FILTER (status = 'Invalid') AS n_invalid
FROM messages
WHERE ts BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 10 MINUTE
GROUP BY ALL
