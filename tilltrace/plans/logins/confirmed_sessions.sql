SELECT seq AS login_seq, user_id, ts AS login_ts,
       lead(seq) OVER history AS logout_seq, lead(ts) OVER history AS logout_ts,
       (epoch_us(logout_ts) - epoch_us(ts)) / 1e6 AS seconds
FROM records
WHERE action = 'LogoutReq' OR action = 'LoginRep' AND status = 'Valid'
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY action = 'LoginRep' AND lead(action) OVER history = 'LogoutReq'
