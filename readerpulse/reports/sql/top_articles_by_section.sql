WITH articles AS (
    SELECT period_active, final_section, content_id, count(DISTINCT userid) AS readers, count(*) AS views
    FROM ({placed_hits})
    WHERE event_type = '0' AND content_id <> ''
    GROUP BY ALL
)
SELECT
    period_active, final_section,
    row_number() OVER (PARTITION BY period_active, final_section ORDER BY readers DESC, views DESC, content_id)
        AS place,
    content_id, readers, views
FROM articles
QUALIFY place <= 10
