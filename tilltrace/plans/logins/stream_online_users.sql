SELECT *, count(*) FILTER (online) OVER () AS n_online
FROM (
    SELECT user_id,
           list(action ORDER BY seq DESC)[:3] = ['LoginRep', 'LoginDbReq', 'LoginReq']
               AND last(status ORDER BY seq) IS NOT DISTINCT FROM 'Valid' AS online,
           max(seq) AS last_seq, arg_max(ts, seq) AS last_ts
    FROM records
    WHERE server_name = 'Login'
    GROUP BY user_id
)
