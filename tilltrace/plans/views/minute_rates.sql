-- The per-second growth of each series in each minute with two samples or more.
SELECT metric, series, job, topic, instance, minute_start,
       sum(if(value < before, value, value - before)) * 1e6 / (epoch_us(max(ts)) - epoch_us(min(ts))) AS rate
FROM (
    SELECT *, date_trunc('minute', ts) AS minute_start,
           lag(value) OVER (PARTITION BY metric, series, minute_start ORDER BY ts) AS before
    FROM samples
)
GROUP BY ALL
HAVING count(*) > 1
