WITH classified AS (
    SELECT *, coalesce(list_position(['CatalogReq', 'CatalogDbReq', 'CatalogDbRep'], action) - 1, 4) AS step,
           if(step = 2 AND len(products) > 0, range(1, len(products) + 1), [0]) AS entry_numbers
    FROM records
    WHERE server_name = 'Catalog'
)
SELECT seq, entry_no::INT AS entry_no, user_id, ts, if(step = 4, 'unknownCommand', action) AS state, step,
       step < 2 OR step = 2 AND status IS NOT DISTINCT FROM 'Valid' AS ok,
       products[entry_no].product_id AS product_id
FROM (SELECT *, unnest(entry_numbers) AS entry_no FROM classified)
