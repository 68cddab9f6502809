WITH lookup AS (SELECT content_key, list(section) AS sections FROM ({content_sections}) GROUP BY ALL),
counts AS (
    SELECT
        product_name,
        CASE
            WHEN forced_section IS NOT NULL THEN 'forced'
            WHEN content_id IS NULL THEN 'no_id'
            WHEN sections IS NULL THEN 'unknown'
            WHEN len(sections) > 1 THEN 'several'
            WHEN sections = ['Other'] THEN 'other'
            ELSE 'single'
        END AS coverage,
        count(*) AS hits,
        count(DISTINCT content_id) AS articles
    FROM ({audience_hits}) LEFT JOIN lookup ON content_id = content_key
    GROUP BY ALL
)
SELECT *, hits / sum(hits) OVER (PARTITION BY product_name) AS hit_share FROM counts
