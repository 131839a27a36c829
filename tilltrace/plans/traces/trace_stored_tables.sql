SELECT table_name, id, row_number() OVER trace AS record_no, time, log, flow, step,
       date_diff('second', lag(time) OVER trace, time) AS gap_seconds
FROM stored_rows LEFT JOIN flow_steps ON log = action
WHERE table_name IN ('request_trace', 'user_trace')
WINDOW trace AS (PARTITION BY table_name, id ORDER BY time, step NULLS LAST, log)
