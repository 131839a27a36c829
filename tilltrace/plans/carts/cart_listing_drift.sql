WITH listings AS (
    SELECT seq, user_id, ts, coalesce(list_sum([line.quantity FOR line IN cart]), 0)::BIGINT AS listed_units,
           (SELECT count(*) FROM requests r
            WHERE r.user_id = l.user_id AND r.status = 'Valid' AND r.order_action = 'Reserve'
              AND (r.ts, r.seq) < (l.ts, l.seq)) AS cart_no
    FROM records l
    WHERE action = 'CardListRedisRep' AND status = 'Valid'
), held AS (
    SELECT l.seq, l.user_id, l.ts, listed_units, product_id, last(quantity ORDER BY c.ts, c.seq) AS quantity
    FROM listings l
    LEFT JOIN cart_changes c ON c.user_id = l.user_id AND c.cart_no = l.cart_no AND (c.ts, c.seq) < (l.ts, l.seq)
    GROUP BY ALL
)
SELECT seq, user_id, ts, listed_units, coalesce(sum(quantity), 0)::BIGINT AS expected_units
FROM held
GROUP BY seq, user_id, ts, listed_units
HAVING listed_units <> expected_units
