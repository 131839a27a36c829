WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ts, seq, entry) AS changed
    FROM sightings
    WHERE price IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY ts, seq, entry) AS period_no
    FROM marked
)
SELECT product_id, period_no, price, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to, count(*) AS n_sightings
FROM numbered
GROUP BY product_id, period_no, price
