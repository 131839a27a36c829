SELECT user_id, count(*) FILTER (action = 'CatalogReq') AS catalog_views,
       count(*) FILTER (action = 'CardActionReq' AND cart_action = 'Add') AS cart_adds
FROM records
GROUP BY user_id
HAVING catalog_views + cart_adds > 0
