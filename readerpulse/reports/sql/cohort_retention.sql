WITH calendar AS ({snapshot_weeks}),
paying AS (SELECT DISTINCT userid, period_active, true AS pays FROM ({active_snapshots})),
reading AS (SELECT DISTINCT userid, period_active, true AS has_hit FROM ({listed_hits})),
members AS (SELECT userid, min(period_active) AS cohort_week FROM paying GROUP BY ALL)
SELECT
    cohort_week,
    (period_active - cohort_week) // 7 AS weeks_since,
    count(*) AS cohort_size,
    count(pays) AS subscribed,
    count(*) FILTER (pays AND has_hit) AS reading,
    count(pays) / count(*) AS retention
FROM members
JOIN calendar ON period_active >= cohort_week
LEFT JOIN paying USING (userid, period_active)
LEFT JOIN reading USING (userid, period_active)
WHERE cohort_week > (SELECT min(period_active) FROM calendar)
GROUP BY ALL
