SELECT seq AS logout_seq, user_id, lag(seq) OVER arrivals AS login_seq, lag(ts) OVER arrivals AS login_ts,
       ts AS logout_ts, abs(epoch_us(ts) - epoch_us(login_ts)) / 1e6 AS seconds
FROM records
WHERE server_name = 'Login' AND (action = 'LogoutReq' OR action = 'LoginRep' AND status = 'Valid')
WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
QUALIFY action = 'LogoutReq' AND lag(action) OVER arrivals = 'LoginRep'
