WITH arrivals AS (
    SELECT hit_id, activity_date, device, min(load_date - activity_date) AS lag_days
    FROM ({audience_hits})
    GROUP BY ALL
),
lags AS (SELECT device, lag_days, count(*) AS hits FROM arrivals GROUP BY ALL)
SELECT
    *,
    sum(hits) OVER (PARTITION BY device ORDER BY lag_days) / sum(hits) OVER (PARTITION BY device) AS arrived_share
FROM lags
