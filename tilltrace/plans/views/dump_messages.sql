-- The messages in the log dumps; malformed ones have only their file and line.
WITH files AS (
    SELECT path,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN [content]
                ELSE regexp_split_to_array(content, '\r?\n') END AS lines
    FROM log_files
), numbered AS (
    SELECT path, line_no, CASE WHEN json_valid(raw) THEN raw::JSON END AS body
    FROM (SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw FROM files)
    WHERE regexp_matches(raw, '[^ \t]')
), envelopes AS (
    SELECT path, line_no, body ->> '$.data.status' AS status,
           CASE WHEN json_type(body, '$.action') = 'VARCHAR' THEN body ->> '$.action' END AS action,
           try_cast(regexp_extract(body ->> '$.commonData.time',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,9})?)Z$', 1)[:26] AS TIMESTAMP) AS ts,
           try_cast(regexp_extract(coalesce(body -> '$.commonData.userId.userId',
               body -> '$.commonData.userId'), '^-?\d+$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(coalesce(body -> '$.commonData.requestId.requestId',
               body -> '$.commonData.requestId'), '^-?\d+$') AS BIGINT) AS request_id
    FROM numbered
), good AS (
    SELECT * FROM envelopes WHERE action <> '' AND ts IS NOT NULL AND user_id IS NOT NULL AND request_id IS NOT NULL
)
SELECT path, line_no, action IS NOT NULL AS well_formed, ts, action, user_id, request_id, status
FROM numbered LEFT JOIN good USING (path, line_no)
