WITH days AS (
    SELECT *, activity_date - row_number() OVER (PARTITION BY userid ORDER BY activity_date)::INT AS anchor
    FROM (SELECT DISTINCT userid, activity_date FROM ({audience_hits}))
),
runs AS (
    SELECT
        userid, min(activity_date) AS first_day, max(activity_date) AS last_day, count(*) AS days,
        first_day - lag(last_day) OVER (PARTITION BY userid ORDER BY anchor) - 1 AS gap
    FROM days
    GROUP BY userid, anchor
)
SELECT
    userid,
    sum(days)::BIGINT AS active_days,
    count(*) AS streaks,
    max(days) AS longest_streak,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    max(if(last_day = {run_date} - 8, days, 0)) AS current_streak,
    coalesce(max(gap), 0) AS longest_gap
FROM runs
GROUP BY userid
