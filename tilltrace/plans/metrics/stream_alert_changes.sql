SELECT metric, series, eval_ts,
       lag(state, 1, 'ok') OVER (PARTITION BY metric, series ORDER BY eval_ts) AS previous_state,
       state, mean_value
FROM evaluations
QUALIFY state <> previous_state
