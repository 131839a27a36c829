-- One finite value per series and instant. `pairs` lists the non-empty labels as name=value.
SELECT metric, pairs, array_to_string(pairs, ',') AS series, make_timestamp(epoch_us(ts)) AS ts,
       max(value) AS value,
       coalesce(max(labels['job']), '') AS job,
       coalesce(max(labels['namespace']), '') AS namespace,
       coalesce(max(labels['instance']), '') AS instance,
       coalesce(max(labels['cluster_name']), '') AS cluster_name,
       coalesce(max(labels['group']), '') AS consumer_group,
       coalesce(max(labels['topic']), '') AS topic,
       coalesce(max(labels['partition']), '') AS partition_no
FROM (
    SELECT *, [e.key || '=' || e.value FOR e IN list_sort(map_entries(labels)) IF e.value <> ''] AS pairs
    FROM metric_samples
    WHERE isfinite(value)
)
GROUP BY ALL
