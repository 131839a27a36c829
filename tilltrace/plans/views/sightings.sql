-- Every known product inside a successful reply.
SELECT ts, seq, entry, action, user_id, request_id, product.*
FROM (
    SELECT ts, seq, action, user_id, request_id,
           unnest(products) AS product, generate_subscripts(products, 1) AS entry
    FROM records
    WHERE status = 'Valid'
)
WHERE product.product_id IS NOT NULL
