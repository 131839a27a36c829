SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM records
WHERE action = 'CatalogProductReq' AND product_id IS NOT NULL
GROUP BY product_id
