WITH selected AS (
    SELECT p.*, s.* EXCLUDE (metric)
    FROM dashboard_panels p JOIN samples s USING (metric)
    WHERE [m FOR m IN matchers IF (m.op = '=') <> if(
        m.value = '', [x FOR x IN pairs IF starts_with(x, m.label || '=')] = [],
        list_contains(pairs, m.label || '=' || m.value)
    )] = []
), in_steps AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(ahead) AS step_start,
           lag(value) OVER (PARTITION BY panel, series, step_start ORDER BY ts) AS before
    FROM (SELECT *, unnest(range(greatest(rate_minutes, 1))) AS ahead FROM selected)
), own_values AS (
    SELECT panel, pairs, series, step_start,
           if(rate_minutes = 0, arg_max(value, ts),
              sum(if(value < before, value, value - before)) * 1e6 / (epoch_us(max(ts)) - epoch_us(min(ts)))) AS value
    FROM in_steps
    GROUP BY panel, pairs, series, step_start, rate_minutes
), partners AS (
    SELECT panel, minute_start, [x FOR x IN pairs IF split_part(x, '=', 1) IN lookup_labels] AS shared,
           max(value) AS value
    FROM dashboard_panels p JOIN minute_values v ON v.metric = p.lookup_metric
    GROUP BY ALL
), readings AS (
    SELECT o.* REPLACE (if(lookup_metric = '', o.value, partners.value) AS value),
           [x FOR x IN pairs IF (split_part(x, '=', 1) IN group_labels) = (group_mode = 'by')] AS scope
    FROM (
        SELECT *, [x FOR x IN pairs IF split_part(x, '=', 1) IN lookup_labels] AS shared
        FROM own_values JOIN dashboard_panels USING (panel)
    ) o
    LEFT JOIN partners ON partners.panel = o.panel AND minute_start = step_start AND partners.shared = o.shared
), points AS (
    SELECT dashboard, panel, series, step_start, value
    FROM readings
    WHERE value IS NOT NULL AND combine IN ('none', 'top')
    QUALIFY combine = 'none'
         OR row_number() OVER (PARTITION BY panel, scope, step_start ORDER BY value DESC, series) <= top_k
    UNION ALL
    SELECT dashboard, panel, scope::VARCHAR, step_start,
           CASE combine WHEN 'sum' THEN sum(value) WHEN 'max' THEN max(value)
                        WHEN 'avg' THEN avg(value) ELSE count(*) END
    FROM readings
    WHERE value IS NOT NULL AND combine NOT IN ('none', 'top')
    GROUP BY dashboard, panel, scope, step_start, combine
)
SELECT dashboard, panel, step_start + to_minutes(ahead) AS refresh_ts, count(*) AS n_points,
       count(DISTINCT series) AS n_series, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       max(step_start) AS last_step
FROM points, range(1, 16) minutes(ahead)
WHERE refresh_ts <= (SELECT make_timestamp(epoch_us(max(ts))) + INTERVAL 1 MINUTE FROM metric_samples)
GROUP BY ALL
