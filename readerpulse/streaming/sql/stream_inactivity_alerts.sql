SELECT
    userid,
    activity_date AS last_active,
    activity_date + 14 AS alert_date,
    lead(activity_date) OVER (PARTITION BY userid ORDER BY activity_date) AS returned_on
FROM (SELECT DISTINCT userid, activity_date FROM ({listed_hits}))
QUALIFY alert_date <= max(activity_date) OVER () AND (returned_on IS NULL OR returned_on > alert_date)
