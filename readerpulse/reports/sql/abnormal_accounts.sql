WITH weekly AS ({usage_master}),
products AS (
    SELECT userid, period_active, count(DISTINCT lower(product)) AS products
    FROM weekly
    WHERE product <> 'All'
    GROUP BY ALL
)
SELECT
    userid, period_active, events, sessions, active_days, products,
    median(events) OVER same_week AS median_events,
    events / sum(events) OVER same_week AS event_share
FROM weekly JOIN products USING (userid, period_active)
WHERE product = 'All'
WINDOW same_week AS (PARTITION BY period_active)
QUALIFY events > 20 * median_events OR 20 * events > sum(events) OVER same_week
