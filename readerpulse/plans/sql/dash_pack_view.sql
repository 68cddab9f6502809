WITH segments AS (
    SELECT
        period_current, product_usage_duration, mpc_current, mpc_type_current, metric_name, metric_value_bin,
        avg(metric_value) AS value, count(DISTINCT userid) AS users
    FROM ({dash_metrics})
    GROUP BY ALL
)
SELECT * EXCLUDE (users) FROM segments WHERE metric_name <> 'No usage'
UNION ALL
SELECT * EXCLUDE (value) REPLACE (replace(metric_name, 'Active Days', 'Users') AS metric_name)
FROM segments
WHERE segments.metric_name IN ('Active Days', 'No usage')
ORDER BY ALL
