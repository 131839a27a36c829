WITH runs AS (
    SELECT user_id, request_id, coalesce(flow, 'unknown') AS flow, count(*) AS n_records,
           list(step ORDER BY ts, seq) AS taken,
           coalesce(bool_or(flow = 'product' AND step = 2 AND status = 'Invalid'), false) AS ends_early
    FROM records LEFT JOIN flow_steps USING (action)
    GROUP BY ALL
)
SELECT user_id, request_id, flow, n_records,
       CASE WHEN taken[1] IS NULL THEN 'unknown_action'
            WHEN list_unique(taken) < n_records THEN 'duplicate'
            WHEN taken <> list_sort(taken) THEN 'out_of_order'
            WHEN NOT list_has_all(taken, if(ends_early, [0, 1, 2], needed)) THEN 'incomplete'
            ELSE 'ok' END AS verdict
FROM runs LEFT JOIN (SELECT flow, list(step) AS needed FROM flow_steps GROUP BY flow) USING (flow)
