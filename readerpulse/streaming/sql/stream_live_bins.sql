WITH running AS (
    UNPIVOT (
        SELECT
            userid, period_active,
            active_days AS "Active Days", events AS "Events", views AS "Views", dwell_mins AS "Dwell_time"
        FROM ({stream_weekly_usage})
        WHERE period_active >= {run_date} - 7
    )
    ON COLUMNS(* EXCLUDE (userid, period_active)) INTO NAME metric_name VALUE metric_value
),
thresholds AS (
    FROM ({metric_thresholds}) WHERE product_usage_duration = 'Recent 1 week usage' AND product = 'All'
)
SELECT
    running.*,
    CASE
        WHEN metric_value >= metric_value_high_pct THEN '3 - High'
        WHEN metric_value > metric_value_low_pct THEN '2 - Medium'
        WHEN metric_value <= metric_value_low_pct THEN '1 - Low'
    END AS metric_value_bin
FROM running LEFT JOIN thresholds USING (metric_name)
WHERE metric_value > 0
