WITH impressions AS (
    SELECT DISTINCT seq, product_id, if(action = 'CatalogDbRep', 'catalog', 'linked') AS source,
           EXISTS (
               SELECT 1 FROM records v
               WHERE v.action = 'CatalogProductReq' AND v.user_id = s.user_id AND v.product_id = s.product_id
                 AND v.ts > s.ts AND v.ts <= s.ts + INTERVAL 5 MINUTE
           ) AS opened
    FROM sightings s
    WHERE action IN ('CatalogDbRep', 'CatalogLinkedProductsDbRep')
)
SELECT source, product_id, count(*) AS n_impressions, count(*) FILTER (opened) AS n_opened,
       n_opened / n_impressions AS open_rate
FROM impressions
GROUP BY source, product_id
