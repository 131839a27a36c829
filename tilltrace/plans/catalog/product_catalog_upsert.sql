SELECT product_id,
       last(description ORDER BY ts, seq, entry) FILTER (description IS NOT NULL) AS description,
       last(price ORDER BY ts, seq, entry) FILTER (price IS NOT NULL) AS price,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_sightings
FROM sightings
GROUP BY product_id
