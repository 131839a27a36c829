SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY views DESC, product_id))::INT AS place,
       product_id, views, views / sum(views) OVER (PARTITION BY log_date) AS share
FROM (
    SELECT ts::DATE AS log_date, product_id, count(*) AS views
    FROM records
    WHERE action = 'CatalogProductReq' AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
