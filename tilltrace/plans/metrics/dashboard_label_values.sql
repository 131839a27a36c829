WITH lags AS (
    SELECT coalesce(labels['namespace'], '') AS namespace, coalesce(labels['cluster_name'], '') AS cluster_name,
           labels['group'] AS consumer_group
    FROM metric_samples
    WHERE metric = 'kafka_consumergroup_group_lag'
)
SELECT *
FROM (
    SELECT 'client_id' AS variable, '' AS namespace, '' AS cluster_name, labels['client_id'] AS choice
    FROM metric_samples
    UNION SELECT 'namespace', '', '', namespace FROM lags
    UNION SELECT 'cluster_name', namespace, '', cluster_name FROM lags
    UNION SELECT 'group', namespace, cluster_name, consumer_group FROM lags
)
WHERE choice <> ''
