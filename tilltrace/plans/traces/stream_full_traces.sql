SELECT trace_by, seq, if(trace_by = 'user', user_id, request_id) AS trace_key,
       epoch_us(ts) / 1e6 AS epoch_seconds, action, log_level, server_name, user_id, request_id,
       data IS NOT NULL AS has_data, data
FROM messages, (VALUES ('request'), ('user')) kinds(trace_by)
