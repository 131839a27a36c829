SELECT seq, user_id, row_number() OVER history AS record_no, request_id, ts, action,
       lag(action) OVER history AS previous_action,
       epoch_us(ts) - lag(epoch_us(ts)) OVER history AS gap_micros
FROM records
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
