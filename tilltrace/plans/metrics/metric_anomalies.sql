WITH centered AS (
    SELECT metric, series, ts, value, quantile_disc(value, 0.5) OVER (PARTITION BY metric, series) AS center
    FROM samples
    WHERE NOT regexp_matches(metric, '(_total|_seconds_sum|_seconds_count|_offset)$')
)
SELECT *, quantile_disc(abs(value - center), 0.5) OVER (PARTITION BY metric, series) AS spread,
       (value - center) / spread AS score
FROM centered
QUALIFY spread > 0 AND abs(score) > 8
