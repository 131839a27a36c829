WITH at_login AS (
    SELECT * FROM messages WHERE server_name = 'Login'
), findings AS (
    SELECT 'request_trace' AS kind, request_id AS id FROM messages
    UNION ALL
    SELECT 'user_trace', user_id FROM messages
    UNION ALL
    SELECT 'rejected', 0 FROM parsed_messages WHERE NOT well_formed
    UNION ALL
    SELECT 'catalog_views', user_id FROM messages WHERE action = 'CatalogReq'
    UNION ALL
    SELECT 'cart_adds', user_id FROM messages WHERE action = 'CardActionReq' AND (body ->> '$.data.action') = 'Add'
    UNION ALL
    SELECT 'online', 0
    FROM at_login
    GROUP BY user_id
    HAVING list(action ORDER BY seq DESC)[:3] = ['LoginRep', 'LoginDbReq', 'LoginReq']
       AND last(status ORDER BY seq) = 'Valid'
    UNION ALL
    SELECT 'sessions', user_id
    FROM at_login
    WHERE action = 'LogoutReq' OR action = 'LoginRep' AND status = 'Valid'
    QUALIFY action = 'LogoutReq' AND lag(action) OVER (PARTITION BY user_id ORDER BY seq) = 'LoginRep'
    UNION ALL
    SELECT 'bursts', user_id
    FROM at_login, range(30) seconds(back)
    WHERE action = 'LoginRep' AND status IS DISTINCT FROM 'Valid'
    GROUP BY user_id, date_trunc('second', ts) - to_seconds(back)
    HAVING count(*) > 3
)
SELECT kind, id, count(*) AS n FROM findings GROUP BY ALL
