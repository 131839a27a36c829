-- The archived records with their time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM log_records
