SELECT measure, topic, if(measure = 'bytes', '', instance) AS instance, minute_start,
       sum(rate) AS rate, count(*) AS n_series
FROM (SELECT *, regexp_extract(metric, '(bytes|records)_consumed_total$', 1) AS measure FROM minute_rates)
WHERE job = 'consumer' AND topic <> '' AND measure <> ''
GROUP BY ALL
