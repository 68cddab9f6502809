SELECT
    userid, period_current, device, device_type, product,
    min(recency) AS recency,
    sum(active_days)::BIGINT AS active_days,
    sum(u.weekend)::BIGINT AS weekend,
    round(100 * sum(u.weekend) / any_value(weekend_days)) AS weekend_pct,
    sum(weekdays)::BIGINT AS weekday,
    round(100 * sum(weekdays) / any_value(week_days)) AS weekday_pct,
    sum(COLUMNS('^(events|sessions|views.*|comments|shares|favourite_.*|video_.*)$'))::BIGINT,
    sum(dwell_mins) AS dwell_mins,
    product_usage_duration
FROM ({usage_master}) u
JOIN ({usage_windows}) ON roll_cont_weeks BETWEEN 14 AND reach
GROUP BY ALL
