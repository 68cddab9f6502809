SELECT
    period_current AS period, product_usage_duration, mpc_type_current AS mpc_type, metric_name, metric_value_bin,
    round(1000 * count(DISTINCT userid) FILTER (outcome_churn = 1) / count(DISTINCT userid)) / 1000
        AS outcome_churn_rate
FROM ({dash_metrics})
WHERE mpc_type_current IN ('Digital', 'Digi-Print')
GROUP BY ALL
HAVING max(outcome_churn) = 1
