SELECT (3 - bit_count(grouping(day, server, level)))::INT AS depth, coalesce(day, '') AS log_date,
       coalesce(server, '') AS server_name, coalesce(level, '') AS log_level,
       count(*) AS n_records, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (status = 'Invalid') AS n_invalid,
       count(*) FILTER (status = 'Invalid' AND level <> 'Error') AS n_hidden
FROM (
    SELECT ts::DATE::VARCHAR AS day, coalesce(server_name, 'unknown') AS server,
           coalesce(log_level, 'unknown') AS level, user_id, status
    FROM records
)
GROUP BY ROLLUP (day, server, level)
HAVING n_records > 0
