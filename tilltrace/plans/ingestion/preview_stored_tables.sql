SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY time, id, log, spent))::INT AS row_no,
       id, time, log, spent
FROM stored_rows
QUALIFY row_no <= 10
