SELECT seq, user_id, request_id, flow, ts,
       lead(flow) OVER (PARTITION BY user_id ORDER BY ts, seq) AS next_flow,
       next_flow IS NOT DISTINCT FROM 'cart_list' AS cart_loaded
FROM requests
QUALIFY flow IN ('product', 'catalog')
