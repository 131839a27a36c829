WITH states AS (
    SELECT date_trunc('minute', ts) AS since, date_trunc('minute', lead(ts) OVER history) AS until,
           action = 'LoginRep' AND status = 'Valid' AND lag(action) OVER history = 'LoginDbReq'
               AND lag(action, 2) OVER history = 'LoginReq' AS online
    FROM records
    WHERE server_name = 'Login'
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
), counts AS (
    SELECT minute_start, count(since) AS n_online
    FROM (SELECT DISTINCT since AS minute_start FROM states)
    LEFT JOIN (SELECT * FROM states WHERE online)
           ON since <= minute_start AND minute_start < coalesce(until, 'infinity')
    GROUP BY minute_start
)
SELECT *, n_online - lag(n_online, 1, 0) OVER (ORDER BY minute_start) AS net_change FROM counts
