SELECT
    activity_date,
    coalesce(forced_section, section, 'Other') AS final_section,
    count(*) AS views,
    count(DISTINCT userid) AS readers,
    count(DISTINCT content_id) AS articles
FROM ({listed_hits})
LEFT JOIN (SELECT DISTINCT content_key, section FROM ({section_matches}))
    ON content_key = if(forced_section IS NULL, content_id, NULL)
WHERE event_type = '0'
GROUP BY ALL
