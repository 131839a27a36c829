WITH windowed AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(ahead) AS window_end,
           lag(value) OVER (PARTITION BY metric, series, window_end ORDER BY ts) AS before
    FROM samples
    JOIN (
        VALUES ('jvm_memory_bytes_used', 'memory'), ('jvm_gc_collection_seconds_sum', 'gc_seconds'),
               ('jvm_gc_collection_seconds_count', 'gc_runs')
    ) panels(metric, panel) USING (metric), range(1, 6) minutes(ahead)
), own_rates AS (
    SELECT panel, pairs, job, window_end,
           sum(if(value < before, value, value - before)) * 1e6 / (epoch_us(max(ts)) - epoch_us(min(ts))) AS rate
    FROM windowed
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT panel, '' AS series, window_end, sum(rate) AS rate FROM own_rates GROUP BY ALL
UNION ALL
SELECT 'node_gc', array_to_string([pair FOR pair IN pairs IF pair NOT LIKE 'gc=%'], ','), window_end, sum(rate)
FROM own_rates
WHERE panel = 'gc_seconds' AND job = 'zookeeper'
GROUP BY ALL
