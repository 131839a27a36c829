SELECT date_trunc('hour', ts) AS hour_start, flow,
       if(flow = 'order', coalesce(order_action, ''), '') AS order_action, count(*) AS n
FROM steps
WHERE step = 0
GROUP BY ALL
