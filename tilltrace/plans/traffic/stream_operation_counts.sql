SELECT date_trunc('minute', ts) AS window_start, flow,
       coalesce(CASE WHEN flow = 'order' THEN order_action END, '') AS order_action, count(*) AS n
FROM decoded
WHERE step = 0
GROUP BY ALL
