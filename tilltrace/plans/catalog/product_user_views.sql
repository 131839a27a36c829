SELECT product_id, user_id, count(*) AS views, min(ts) AS first_ts, max(ts) AS last_ts
FROM records
WHERE action = 'CatalogProductReq' AND product_id IS NOT NULL
GROUP BY ALL
