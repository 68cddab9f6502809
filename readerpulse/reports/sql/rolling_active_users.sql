WITH days AS (
    SELECT DISTINCT userid, activity_date AS day, unnest([device, 'All']) AS device FROM ({listed_hits})
),
calendar AS (
    SELECT
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM days))::DATE AS activity_date,
        device
    FROM (SELECT DISTINCT device FROM days)
)
SELECT
    activity_date, c.device,
    count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d,
    count(DISTINCT userid) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar c LEFT JOIN days d ON c.device = d.device AND day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date, c.device
