WITH lists AS (
    SELECT seq, action, json_extract(body, '$.data.products[*]') AS entries
    FROM messages
    WHERE action IN ('CatalogDbRep', 'CatalogLinkedProductsDbRep', 'CardListRedisRep')
    UNION ALL
    SELECT seq, action, [json_extract(body, '$.data.data')]
    FROM messages
    WHERE action = 'CatalogProductDbRep' AND json_type(body, '$.data.data') = 'OBJECT'
), entries AS (
    SELECT seq, action, generate_subscripts(entries, 1)::INT AS entry_no,
           unnest(if(action = 'CardListRedisRep', entries, NULL)) AS line,
           unnest(if(action = 'CardListRedisRep', NULL, entries)) AS product
    FROM lists
)
SELECT seq, entry_no, action,
       try_cast(regexp_extract(coalesce(line -> '$[0].productId', line -> '$[0]',
           product -> '$.productId.productId', product -> '$.productId'), '^-?\d+$') AS BIGINT) AS product_id,
       CASE WHEN json_type(product, '$.description') = 'VARCHAR' THEN product ->> '$.description' END
       AS description,
       try_cast(regexp_extract(coalesce(product -> '$.price.price', product -> '$.price'), '^-?\d+$') AS BIGINT)
       AS price,
       try_cast(regexp_extract(json_extract(line, '$[1]'), '^-?\d+$') AS BIGINT) AS quantity
FROM entries
