WITH published AS (
    SELECT unnest(['engagement_rollup', 'engagement_current']) AS table_name, * FROM ({engagement_rollup})
    UNION ALL BY NAME
    SELECT unnest(['section_rollup', 'section_current']) AS table_name, * FROM ({section_rollup})
    UNION ALL BY NAME
    SELECT 'engagement_rollup' AS table_name, * FROM ({engagement_rollup:2024-01-29})
    UNION ALL BY NAME
    SELECT 'section_rollup' AS table_name, * FROM ({section_rollup:2024-01-29})
    UNION ALL BY NAME
    SELECT 'dash_metrics' AS table_name, * FROM ({dash_metrics})
)
SELECT
    table_name, period_current::DATE AS period_current, product_usage_duration,
    count(*) AS row_count,
    count(DISTINCT userid) AS user_count,
    count(DISTINCT userid) FILTER (outcome_churn = 1) AS churners
FROM published
GROUP BY ALL
