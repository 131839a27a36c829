SELECT user_id, product_id, last(quantity ORDER BY ts, seq) AS quantity
FROM cart_changes c
WHERE cart_no = (
    SELECT count(*) FROM requests r WHERE r.user_id = c.user_id AND status = 'Valid' AND order_action = 'Reserve'
)
GROUP BY ALL
HAVING last(quantity ORDER BY ts, seq) > 0
