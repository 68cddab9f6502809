WITH tenures AS (
    SELECT userid, product_usage_duration, {run_date} - min(start_date) AS tenure
    FROM ({active_snapshots}) JOIN ({usage_windows}) ON {run_date} - dt BETWEEN 8 AND reach
    GROUP BY ALL
),
bins AS (SELECT userid, product_usage_duration, act_days_cat AS bin FROM ({metrics_wide}) WHERE product = 'All')
SELECT
    product_usage_duration,
    CASE
        WHEN tenure BETWEEN 0 AND 89 THEN '0-89'
        WHEN tenure BETWEEN 90 AND 364 THEN '90-364'
        WHEN tenure BETWEEN 365 AND 1094 THEN '365-1094'
        WHEN tenure > 1094 THEN '1095+'
        ELSE 'Unknown'
    END AS tenure_band,
    coalesce(bin, 'No usage') AS act_days_cat,
    count(*) AS subscribers,
    sum(outcome_churn)::BIGINT AS churners,
    avg(outcome_churn) AS churn_rate
FROM ({outcome_status})
JOIN tenures USING (userid, product_usage_duration)
LEFT JOIN bins USING (userid, product_usage_duration)
GROUP BY ALL
