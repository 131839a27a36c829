SELECT metric, namespace, cluster_name, minute_start, (row_number() OVER ranking)::INT AS place, series, value
FROM minute_values
WHERE regexp_full_match(metric, 'kafka_consumergroup_group_(max_)?lag(_seconds)?')
WINDOW ranking AS (PARTITION BY metric, namespace, cluster_name, minute_start ORDER BY value DESC, series)
QUALIFY place <= if(contains(metric, 'max'), 50, 25)
