-- The dashboard table of the including statement's `outcomes` and `binned`.
SELECT
    userid, o.period_current, product_usage_duration, mpc_current, mpc_type_current, outcome_churn,
    coalesce(COLUMNS('^(device|device_type|product|metric_name)$'), 'No usage') AS "\0",
    coalesce(b.metric_value, 0) AS metric_value,
    coalesce(b.metric_value_bin, 'No usage') AS metric_value_bin
FROM outcomes o LEFT JOIN binned b USING (userid, product_usage_duration)
WHERE product_usage_duration <> 'All'
