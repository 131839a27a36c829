SELECT metric, series, minute_start, rate
FROM minute_rates
WHERE job = 'consumer' AND ends_with(metric, 'fetch_total')
   OR job = 'consumer' AND topic = '' AND regexp_matches(metric, '(bytes|records)_consumed_total$')
   OR job = 'zookeeper' AND metric = 'process_cpu_seconds_total'
