WITH days AS (
    SELECT
        userid, period_current, period_current - activity_date AS age, final_section,
        count(DISTINCT content_id) AS art_cnt
    FROM ({placed_hits})
    GROUP BY ALL
)
SELECT
    userid, period_current, product_usage_duration,
    {section_columns}
FROM days d
JOIN ({usage_windows}) ON age BETWEEN 14 AND reach
WHERE age % 7 = 0
    AND (
        final_section NOT IN ('Weekend', 'World')
        OR EXISTS (FROM days n WHERE n.userid = d.userid AND n.age = d.age AND n.final_section = 'News')
    )
GROUP BY ALL
