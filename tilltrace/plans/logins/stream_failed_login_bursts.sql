SELECT user_id, date_trunc('second', ts) - to_seconds(back) AS window_start,
       date_trunc('second', ts) + to_seconds(30 - back) AS window_end, count(*) AS n_failures
FROM records, range(30) seconds(back)
WHERE server_name = 'Login' AND action = 'LoginRep' AND status IS DISTINCT FROM 'Valid'
GROUP BY ALL
HAVING n_failures > 3
