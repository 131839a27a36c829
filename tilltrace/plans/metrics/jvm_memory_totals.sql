SELECT array_to_string([pair FOR pair IN pairs IF pair NOT LIKE 'area=%'], ',') AS series, minute_start,
       sum(value) AS bytes_used, count(*) AS n_series
FROM minute_values
WHERE metric = 'jvm_memory_bytes_used' AND job = 'zookeeper'
GROUP BY ALL
