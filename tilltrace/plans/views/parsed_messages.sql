-- Every raw message with its envelope. An id is read from its JSON text, which must be bare digits.
SELECT *, coalesce(action <> '' AND ts IS NOT NULL AND user_id IS NOT NULL AND request_id IS NOT NULL, false)
          AS well_formed
FROM (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, raw, body,
           CASE WHEN json_type(body, '$.action') = 'VARCHAR' THEN body ->> '$.action' END AS action,
           try_cast(regexp_extract(body ->> '$.commonData.time',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,9})?)Z$', 1)[:26] AS TIMESTAMP) AS ts,
           try_cast(regexp_extract(coalesce(body -> '$.commonData.userId.userId',
               body -> '$.commonData.userId'), '^-?\d+$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(coalesce(body -> '$.commonData.requestId.requestId',
               body -> '$.commonData.requestId'), '^-?\d+$') AS BIGINT) AS request_id
    FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS body FROM log_messages)
)
