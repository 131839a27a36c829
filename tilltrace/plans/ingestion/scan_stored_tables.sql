SELECT table_name, date_trunc('hour', time) AS hour_start, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(time) AS first_time, max(time) AS last_time
FROM stored_rows
WHERE time >= '2022-12-30' AND time < '2023-01-04'
GROUP BY ALL
