WITH pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS after_pause
    FROM records
), visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM pauses
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_records,
       count(*) FILTER (action IN ('CatalogReq', 'CatalogProductReq')) AS n_page_views,
       count(*) FILTER (status = 'Invalid') AS n_errors, bool_or(action = 'LogoutReq') AS logged_out
FROM visits
GROUP BY user_id, visit
