WITH hits AS ({audience_hits}),
levels AS (
    SELECT * FROM hits
    UNION ALL
    SELECT * REPLACE ('All' AS device, 'All' AS device_type, 'All' AS product) FROM hits
)
SELECT
    userid, period_current, period_active, roll_cont_weeks, device, device_type, product,
    min(period_current - activity_date) AS recency,
    count(DISTINCT activity_date) AS active_days,
    count(DISTINCT activity_date) FILTER (is_weekend) AS weekend,
    count(DISTINCT activity_date) FILTER (NOT is_weekend) AS weekdays,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = '0') AS views,
    count(*) FILTER (event_type = '0' AND previous_hit_page_name = 'search results') AS views_from_search,
    sum(is_comment)::BIGINT AS comments,
    sum(is_share)::BIGINT AS shares,
    sum(is_save_add)::BIGINT AS favourite_adds,
    sum(is_save_remove)::BIGINT AS favourite_removes,
    sum(is_video_play)::BIGINT AS video_starts,
    sum(is_video_complete)::BIGINT AS video_completes,
    round(sum(timed_secs) / 60) AS dwell_mins
FROM levels
GROUP BY ALL
