SELECT
    userid, period_active, level AS product,
    max(activity_date) AS last_active,
    count(DISTINCT activity_date) AS active_days,
    count(DISTINCT activity_date) FILTER (is_weekend) AS weekend,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = '0') AS views,
    sum(is_share)::BIGINT AS shares,
    round(sum(timed_secs) / 60) AS dwell_mins
FROM (SELECT *, unnest([product, 'All']) AS level FROM ({listed_hits}))
GROUP BY ALL
