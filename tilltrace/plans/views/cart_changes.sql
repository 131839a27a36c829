-- Each change to a cart, with the number of reservations before it and the product's quantity after it.
SELECT user_id, product_id, ts, seq, cart_no,
       list_reduce(
           list_prepend(0, list(change) OVER (PARTITION BY user_id, cart_no, product_id ORDER BY ts, seq)),
           lambda held, step: greatest(held + step, 0)
       )::BIGINT AS quantity
FROM (
    SELECT *, CASE cart_action WHEN 'Add' THEN 1 WHEN 'Remove' THEN -1 END AS change,
           count(*) FILTER (order_action = 'Reserve') OVER (PARTITION BY user_id ORDER BY ts, seq) AS cart_no
    FROM requests
    WHERE status = 'Valid'
)
WHERE flow = 'cart_action' AND product_id IS NOT NULL AND change IS NOT NULL
