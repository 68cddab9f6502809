WITH mixes AS (
    SELECT
        userid, product_usage_duration,
        string_agg(DISTINCT device, '+' ORDER BY device) FILTER (device <> 'All') AS mix,
        any_value(active_days) FILTER (product = 'All') AS days
    FROM ({window_usage})
    GROUP BY ALL
)
SELECT
    product_usage_duration, mpc_type_current,
    coalesce(mix, 'No usage') AS device_mix,
    count(*) AS subscribers,
    sum(outcome_churn)::BIGINT AS churners,
    avg(outcome_churn) AS churn_rate,
    avg(coalesce(days, 0)) AS mean_active_days
FROM ({outcome_status}) LEFT JOIN mixes USING (userid, product_usage_duration)
WHERE product_usage_duration <> 'All'
GROUP BY ALL
