WITH daily AS (
    SELECT *, ts::DATE AS log_date, ts < '2024-01-04' AS in_training FROM moves WHERE ts::DATE = next_ts::DATE
), scored AS (
    SELECT *, -ln((count(*) FILTER (in_training) OVER (PARTITION BY flow, next_flow) + 1)
                / (count(*) FILTER (in_training) OVER (PARTITION BY flow)
                   + (SELECT count(DISTINCT flow) FROM flow_steps))) AS cost
    FROM daily
)
SELECT user_id, log_date, count(*) AS n_moves, avg(cost) AS surprise, max(cost) AS max_surprise
FROM scored
WHERE NOT in_training
GROUP BY ALL
