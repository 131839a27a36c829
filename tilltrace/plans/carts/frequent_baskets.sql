WITH members AS (
    SELECT DISTINCT first(r.seq ORDER BY r.ts, r.seq) AS basket, a.product_id AS item
    FROM records a JOIN records r ON r.user_id = a.user_id AND (r.ts, r.seq) > (a.ts, a.seq)
    WHERE a.action = 'CardActionReq' AND a.cart_action = 'Add' AND a.product_id IS NOT NULL
      AND r.action = 'OrderActionReq' AND r.order_action = 'Reserve'
    GROUP BY a.seq, a.product_id
), item_sets AS (
    SELECT [a.item, b.item] AS items FROM members a JOIN members b USING (basket) WHERE a.item < b.item
    UNION ALL
    SELECT [a.item, b.item, c.item]
    FROM members a JOIN members b USING (basket) JOIN members c USING (basket)
    WHERE a.item < b.item AND b.item < c.item
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS n_baskets,
       count(*) / (SELECT count(DISTINCT basket) FROM members) AS support
FROM item_sets
GROUP BY items
HAVING count(*) >= 3
