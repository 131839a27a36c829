WITH readings AS (
    SELECT namespace, panel, minute_start, low, high,
           CASE panel WHEN 'nodes' THEN count(*) WHEN 'znodes' THEN avg(value) ELSE sum(value) END AS value
    FROM minute_values
    JOIN (
        VALUES ('zookeeper_quorumsize', 'nodes', 2, 3),
               ('zookeeper_numaliveconnections', 'connections', 60, 120),
               ('zookeeper_inmemorydatatree_nodecount', 'znodes', 500, 800),
               ('zookeeper_inmemorydatatree_watchcount', 'watchers', 100, 200)
    ) lights(metric, panel, low, high) USING (metric)
    GROUP BY namespace, panel, minute_start, low, high
)
SELECT namespace, panel, minute_start, value,
       CASE WHEN value < low THEN if(panel = 'nodes', 'red', 'green')
            WHEN value < high THEN 'orange'
            ELSE if(panel = 'nodes', 'green', 'red') END AS band
FROM readings
QUALIFY minute_start = max(minute_start) OVER (PARTITION BY namespace, panel)
