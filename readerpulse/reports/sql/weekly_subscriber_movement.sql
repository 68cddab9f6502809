WITH weeks AS (SELECT DISTINCT userid, period_active FROM ({active_snapshots})),
moves AS (
    SELECT
        period_active,
        CASE
            WHEN (userid, period_active - 7) IN (SELECT userid, period_active FROM weeks) THEN 'retained'
            WHEN period_active = min(period_active) OVER (PARTITION BY userid) THEN 'joined'
            ELSE 'returned'
        END AS kind
    FROM weeks
    UNION ALL
    SELECT period_active + 7, 'churned'
    FROM (FROM weeks EXCEPT SELECT userid, period_active - 7 FROM weeks)
)
SELECT
    period_active,
    count(*) FILTER (kind <> 'churned') AS subscribers,
    count(*) FILTER (kind = 'retained') AS retained,
    count(*) FILTER (kind = 'joined') AS joined,
    count(*) FILTER (kind = 'returned') AS returned,
    count(*) FILTER (kind = 'churned') AS churned,
    avg((kind = 'churned')::INT) FILTER (kind IN ('churned', 'retained')) AS churn_rate
FROM ({snapshot_weeks}) LEFT JOIN moves USING (period_active)
GROUP BY ALL
