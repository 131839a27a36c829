SELECT seq, user_id, ts, coalesce(state, 'unknownCommand') AS state, coalesce(known.step, 4) AS step,
       coalesce(known.step <> 2 OR known.step = 2 AND status = 'Valid', false) AS ok
FROM records
LEFT JOIN (
    VALUES ('LoginReq', 'initialRequest', 0), ('LoginDbReq', 'dbRequest', 1),
           ('LoginRep', 'dbResponse', 2), ('LogoutReq', 'logoutRequest', 3)
) known(action, state, step) USING (action)
WHERE server_name = 'Login'
