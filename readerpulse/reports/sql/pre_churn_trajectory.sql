WITH member_weeks AS (
    SELECT userid, outcome_churn, unnest(generate_series(14, 91, 7)) AS roll_cont_weeks
    FROM ({outcome_status})
    WHERE product_usage_duration = 'Recent 1 week usage'
)
SELECT
    outcome_churn, roll_cont_weeks,
    count(*) AS subscribers,
    count(product) AS readers,
    avg(coalesce(active_days, 0)) AS mean_active_days,
    median(coalesce(views, 0)) AS median_views,
    median(coalesce(dwell_mins, 0)) AS median_dwell_mins
FROM member_weeks LEFT JOIN (FROM ({usage_master}) WHERE product = 'All') USING (userid, roll_cont_weeks)
GROUP BY ALL
