WITH history AS (
    SELECT * FROM ({section_rollup:2024-01-08})
    UNION ALL SELECT * FROM ({section_rollup:2024-01-15})
    UNION ALL SELECT * FROM ({section_rollup:2024-01-22})
    UNION ALL SELECT * FROM ({section_rollup:2024-01-29})
    UNION ALL SELECT * FROM ({section_rollup:2024-02-01})
    UNION ALL SELECT * FROM ({section_rollup:2024-02-05})
)
SELECT
    period_current, userid, product_usage_duration, recency, act_days_value, act_days_cat,
    events_value, dwell_time_value, tenure_days, outcome_churn,
    list_sum([*COLUMNS('_articles$|_review$|^the_game$')])::BIGINT AS total_articles
FROM history
