WITH journeys AS (
    SELECT ts::DATE AS log_date,
           string_agg(CASE WHEN flow = 'login' THEN '1'
                           WHEN flow = 'product' THEN '2'
                           WHEN flow = 'cart_action' AND cart_action = 'Add' THEN '3'
                           WHEN flow = 'order' AND order_action = 'Reserve' THEN '4'
                           WHEN flow = 'payment' THEN '5' END, '' ORDER BY ts, seq) AS stages
    FROM requests
    WHERE status = 'Valid'
    GROUP BY log_date, user_id
)
SELECT log_date, count(*) AS n_login,
       count(*) FILTER (regexp_matches(stages, '1.*2')) AS n_viewed,
       count(*) FILTER (regexp_matches(stages, '1.*2.*3')) AS n_added,
       count(*) FILTER (regexp_matches(stages, '1.*2.*3.*4')) AS n_reserved,
       count(*) FILTER (regexp_matches(stages, '1.*2.*3.*4.*5')) AS n_paid
FROM journeys
WHERE contains(stages, '1')
GROUP BY log_date
