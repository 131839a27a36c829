SELECT product_id, user_id, count(*) AS views, max(ts) AS last_ts,
       (sum(count(*)) OVER product)::BIGINT AS product_views, count(*) OVER product AS product_viewers
FROM decoded
WHERE action = 'CatalogProductReq' AND product_id IS NOT NULL
GROUP BY product_id, user_id
WINDOW product AS (PARTITION BY product_id)
