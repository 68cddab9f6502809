SELECT
    v.*, t.metric_value_low_pct, t.metric_value_high_pct,
    if(metric_value >= t.metric_value_high_pct, '3 - High',
        if(metric_value > t.metric_value_low_pct, '2 - Medium', '1 - Low')) AS metric_value_bin
FROM ({metrics_unpivoted}) v
JOIN ({metric_thresholds}) t USING (product_usage_duration, product, metric_name)
