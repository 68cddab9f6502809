WITH hits AS (
    SELECT *, activity_date + (7 - isodow(activity_date))::INTEGER AS period_active, row_number() OVER () AS number
    FROM activity
    WHERE {run_date} - activity_date BETWEEN 8 AND 91 AND lower(product) IN (SELECT product_name FROM product_rules)
), credited AS (
    SELECT first(s.customer_id ORDER BY s.hit_time, s.customer_id) AS userid, a.period_active, a.event_type,
           a.time_spent_secs AS secs
    FROM hits a JOIN hits s ON s.session_id = a.session_id AND s.hit_time >= a.hit_time
    WHERE a.customer_id IS NULL AND s.customer_id IS NOT NULL AND a.session_id != ''
    GROUP BY a.number, a.period_active, a.event_type, a.time_spent_secs
), own AS (
    SELECT customer_id AS userid, period_active, count(*) AS events, count(*) FILTER (event_type = '0') AS views
    FROM hits GROUP BY ALL
)
SELECT userid, period_active, coalesce(events, 0) AS events, coalesce(views, 0) AS views,
       count(*) AS gained_events, count(*) FILTER (event_type = '0') AS gained_views,
       coalesce(sum(secs) FILTER (secs > 0 AND isfinite(secs)), 0) AS gained_secs
FROM credited LEFT JOIN own USING (userid, period_active)
GROUP BY ALL
