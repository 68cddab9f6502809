WITH days AS (
    SELECT
        userid,
        coalesce(sum(active_days) FILTER (roll_cont_weeks BETWEEN 14 AND 35), 0)::BIGINT AS recent_days,
        coalesce(sum(active_days) FILTER (roll_cont_weeks BETWEEN 42 AND 91), 0)::BIGINT AS earlier_days
    FROM ({usage_master})
    WHERE product = 'All'
    GROUP BY ALL
)
SELECT
    userid, mpc_current, recent_days, earlier_days,
    1 - 2 * recent_days / earlier_days AS decline,
    row_number() OVER (ORDER BY earlier_days - 2 * recent_days DESC, userid) AS priority
FROM ({outcome_status}) JOIN days USING (userid)
WHERE product_usage_duration = 'Recent 1 week usage'
    AND outcome_churn = 0 AND earlier_days >= 8 AND earlier_days >= 4 * recent_days
