-- The true percentiles are multiples of 0.01, so rounding only removes floating-point error.
SELECT
    period_current, device, device_type, product_usage_duration, product, metric_name,
    count(*) AS users,
    round(quantile_cont(metric_value, 0.33), 2) AS metric_value_low_pct,
    round(quantile_cont(metric_value, 0.66), 2) AS metric_value_high_pct
FROM ({metrics_unpivoted})
GROUP BY ALL
