WITH own AS (
    SELECT table_name, time, if(table_name = 'request_trace', log, id::VARCHAR) AS subject, count(*) AS n
    FROM stored_rows
    WHERE table_name <> 'user_trace'
    GROUP BY ALL
), counterparts AS (
    SELECT fed.name AS table_name, time, if(fed.name = 'request_trace', log, id::VARCHAR) AS subject, count(*) AS n
    FROM stored_rows s
    JOIN (VALUES ('request_trace', NULL), ('online_user', 'LoginReq'), ('failed_login', 'LoginRep'),
                 ('users_spend_time_online', 'LogoutReq')) fed(name, action) ON coalesce(action, log) = log
    WHERE s.table_name = 'user_trace'
    GROUP BY ALL
), compared AS (
    SELECT table_name, time, coalesce(own.n, 0) AS n_own, coalesce(counterparts.n, 0) AS n_other
    FROM own FULL JOIN counterparts USING (table_name, time, subject)
)
SELECT table_name, date_trunc('hour', time) AS hour_start, sum(n_own)::BIGINT AS n_rows,
       sum(n_other)::BIGINT AS n_counterparts, sum(greatest(n_own - n_other, 0))::BIGINT AS n_surplus,
       (sum(greatest(n_other - n_own, 0)) FILTER (table_name IN ('request_trace', 'online_user')))::BIGINT AS n_missing
FROM compared
GROUP BY ALL
