SELECT
    product_usage_duration, product, metric_name,
    a.users AS previous_users, b.users,
    a.metric_value_low_pct AS previous_low, b.metric_value_low_pct AS low,
    a.metric_value_high_pct AS previous_high, b.metric_value_high_pct AS high,
    b.users / a.users - 1 AS users_change,
    low / previous_low - 1 AS low_change,
    high / previous_high - 1 AS high_change
FROM ({metric_thresholds:2024-01-29}) a
FULL JOIN ({metric_thresholds:2024-02-05}) b USING (product_usage_duration, product, metric_name)
