SELECT ts::DATE AS log_date, user_id, count(*) AS n_records, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (action = 'LoginRep' AND status = 'Valid') AS n_logins,
       count(*) FILTER (action = 'LoginRep' AND status = 'Invalid') AS n_failed_logins,
       count(*) FILTER (action IN ('CatalogReq', 'CatalogProductReq')) AS n_page_views,
       count(DISTINCT product_id) FILTER (action = 'CatalogProductReq') AS n_products,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM records
GROUP BY ALL
