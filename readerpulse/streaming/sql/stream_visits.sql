WITH hits AS (
    SELECT *, hit_time > lag(hit_time) OVER (PARTITION BY userid ORDER BY hit_time) + INTERVAL 30 MINUTES AS opens
    FROM ({listed_hits})
    WHERE load_date <= activity_date + 8
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY hit_time) AS visit FROM hits)
SELECT
    userid,
    min(hit_time) AS visit_start,
    max(hit_time) AS visit_end,
    count(*) AS events,
    count(*) FILTER (event_type = '0') AS views
FROM numbered
GROUP BY userid, visit
