SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start,
       date_trunc('minute', ts) + to_minutes(5 - back) AS window_end, count(DISTINCT user_id) AS n_users
FROM records, range(5) minutes(back)
WHERE action IN ('CatalogReq', 'CatalogProductReq')
GROUP BY ALL
