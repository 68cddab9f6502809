-- The engagement rollup of the including statement's `wide` and `outcomes`.
SELECT
    userid, w.period_current::VARCHAR AS period_current, product_usage_duration,
    device, device_type, product, recency,
    act_days_value::BIGINT AS act_days_value, act_days_cat,
    weekend_value::BIGINT AS weekend_value, weekend_cat,
    weekend_pct_value::BIGINT AS weekend_pct_value, weekend_pct_cat,
    weekday_value::BIGINT AS weekday_value, weekday_cat,
    weekday_pct_value::BIGINT AS weekday_pct_value, weekday_pct_cat,
    events_value::BIGINT AS events_value, events_cat,
    views_value::BIGINT AS views_value, views_cat,
    dwell_time_value::BIGINT AS dwell_time_value, dwell_time_cat,
    search_views_value::BIGINT AS search_views_value, search_views_cat,
    comments_value::BIGINT AS comments_value, comments_cat,
    shares_value::BIGINT AS shares_value, shares_cat,
    video_starts_value::BIGINT AS video_starts_value, video_starts_cat,
    video_completes_value::BIGINT AS video_completes_value, video_completes_cat,
    favourite_adds_value::BIGINT AS favourite_adds_value, favourite_adds_cat,
    favourite_removes_value::BIGINT AS favourite_removes_value, favourite_removes_cat,
    coalesce(contract_start_date::VARCHAR, '9999-12-31') AS c_contract_start_date,
    coalesce(COLUMNS('^tenure_.*'), 0) AS "c_\0",
    mpc_current, mpc_type_current, outcome_churn
FROM wide w JOIN outcomes USING (userid, product_usage_duration)
