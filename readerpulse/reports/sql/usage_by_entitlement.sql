WITH states AS (
    SELECT userid, dt, coalesce(max(print_or_digi_flag) FILTER (is_active), 'Inactive') AS held
    FROM ({eligible_snapshots})
    GROUP BY ALL
)
SELECT
    period_active, device,
    if(activity_date - dt <= 6, held, 'None') AS entitlement,
    count(*) AS hits,
    count(*) FILTER (event_type = '0') AS views,
    count(DISTINCT h.userid) AS users
FROM ({audience_hits}) h
ASOF LEFT JOIN states s ON h.userid = s.userid AND h.activity_date >= s.dt
GROUP BY ALL
