-- The rows that the five result topics yield for their tables.
SELECT *
FROM (
    SELECT topic AS table_name,
           try_cast(regexp_extract(json_extract(body, if(topic = 'request_trace', '$.request_id', '$.user_id')),
               '^-?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(body ->> '$.time',
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS time,
           CASE WHEN topic LIKE '%trace' AND json_type(body, '$.log') = 'VARCHAR'
                THEN body ->> '$.log' END AS log,
           CASE WHEN topic = 'users_spend_time_online'
                THEN try_cast(regexp_extract(json_extract(body, '$.spent'), '^-?\d+$') AS BIGINT) END AS spent
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM table_feed)
)
WHERE id IS NOT NULL AND time IS NOT NULL AND (
    table_name IN ('online_user', 'failed_login')
    OR table_name IN ('request_trace', 'user_trace') AND log IS NOT NULL
    OR spent IS NOT NULL
)
