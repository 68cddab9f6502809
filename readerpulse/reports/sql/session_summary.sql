SELECT
    userid, session_id,
    min(hit_time) AS started,
    max(hit_time) AS ended,
    count(*) AS events,
    count(*) FILTER (event_type = '0') AS views,
    count(*) FILTER (event_type = '0' AND previous_hit_page_name = 'search results') AS search_views,
    count(DISTINCT content_id) FILTER (event_type = '0' AND content_id <> '') AS articles,
    first(content_id ORDER BY hit_time, hit_id, content_id) FILTER (event_type = '0' AND content_id <> '')
        AS entry_article,
    coalesce(sum(timed_secs), 0) AS dwell_secs,
    views <= 1 AS is_bounce
FROM ({audience_hits})
WHERE session_id <> ''
GROUP BY userid, session_id
