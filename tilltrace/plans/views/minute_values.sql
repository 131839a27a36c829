-- The latest sample of each series in each minute.
SELECT *, date_trunc('minute', ts) AS minute_start
FROM samples
QUALIFY row_number() OVER (PARTITION BY metric, series, minute_start ORDER BY ts DESC) = 1
