SELECT topic AS table_name, date_trunc('hour', time) AS hour_start,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(spent)::BIGINT AS total_spent
FROM routed_rows
GROUP BY ALL
