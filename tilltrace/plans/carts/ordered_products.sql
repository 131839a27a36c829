WITH reservations AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) - 1 AS cart_no
    FROM requests
    WHERE status = 'Valid' AND order_action = 'Reserve'
), lines AS (
    SELECT r.seq, c.product_id, user_id, r.order_id, r.ts, last(quantity ORDER BY c.ts, c.seq) AS quantity
    FROM reservations r JOIN cart_changes c USING (user_id, cart_no)
    GROUP BY ALL
), prices AS (
    SELECT product_id, ts, max(price) AS price FROM sightings WHERE price IS NOT NULL GROUP BY ALL
)
SELECT l.*, price, quantity * price AS line_total
FROM lines l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.ts >= p.ts
WHERE quantity > 0
