SELECT date_trunc('minute', ts) AS minute_start, count(DISTINCT user_id) AS n_users, count(*) AS n_views
FROM records
WHERE action IN ('CatalogReq', 'CatalogProductReq')
GROUP BY ALL
