SELECT namespace, cluster_name, consumer_group, minute_start, sum(value) AS consumed_offset,
       sum(latest) AS latest_offset, count(*) AS n_series, count(*) - count(latest) AS n_unmatched
FROM minute_values
LEFT JOIN (
    SELECT namespace, cluster_name, topic, partition_no, minute_start, max(value) AS latest
    FROM minute_values
    WHERE metric = 'kafka_partition_latest_offset'
    GROUP BY ALL
) USING (namespace, cluster_name, topic, partition_no, minute_start)
WHERE metric = 'kafka_consumergroup_group_offset'
GROUP BY ALL
