WITH reading AS (
    SELECT DISTINCT userid AS reader, activity_date, coalesce(forced_section, section, 'Other') AS section
    FROM ({listed_hits})
    LEFT JOIN (SELECT DISTINCT content_key, section FROM ({section_matches}))
        ON content_key = if(forced_section IS NULL, content_id, NULL)
    WHERE event_type = '0'
), touches AS (
    SELECT userid, spell_start, spell_number > 1 AS is_return, coalesce(section, 'No usage') AS final_section,
           1 / count(*) OVER spell AS even_share,
           1 / count(*) OVER (PARTITION BY userid, spell_start, activity_date) AS day_share,
           activity_date IS NOT DISTINCT FROM min(activity_date) OVER spell AS is_first,
           activity_date IS NOT DISTINCT FROM max(activity_date) OVER spell AS is_last
    FROM ({subscription_spells})
    LEFT JOIN reading ON reader = userid AND spell_start - activity_date BETWEEN 1 AND 14
    WHERE spell_start >= (SELECT min(dt) + 14 FROM account_snapshots)
    WINDOW spell AS (PARTITION BY userid, spell_start)
)
SELECT is_return, final_section, count(DISTINCT (userid, spell_start)) AS spells, sum(even_share) AS even_credit,
       sum(if(is_first, day_share, 0)) AS first_credit, sum(if(is_last, day_share, 0)) AS last_credit
FROM touches
GROUP BY ALL
