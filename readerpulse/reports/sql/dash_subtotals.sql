SELECT
    product_usage_duration,
    coalesce(d.mpc_type_current, 'All') AS mpc_type_current,
    coalesce(d.device, 'All') AS device,
    coalesce(d.product, 'All') AS product,
    count(DISTINCT userid) AS subscribers,
    count(DISTINCT userid) FILTER (outcome_churn = 1) AS churners,
    churners / subscribers AS churn_rate
FROM ({dash_metrics}) d
WHERE d.product <> 'All'
GROUP BY product_usage_duration, CUBE (d.mpc_type_current, d.device, d.product)
