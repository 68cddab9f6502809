-- Every article row of both sources, with the phrases that its section name contains, in rule order.
WITH names AS (
    SELECT 'catalogue' AS source, content_key, lower(section_level2) AS name, dt FROM content_catalogue
    UNION ALL
    SELECT 'reference', article_id, lower(section_name), NULL FROM content_reference
),
matched AS (
    SELECT *, list_filter(
        ['news', 'front', 'business', 'life', 'mindgames', 'opinion', 'sport', 'comment', 'arts', 'culture',
         'driving', 'home', 'magazine', 'money', 'news review', 'puzzles', 'register', 'saturday review',
         'style', 'the game', 'plus', 'pullout', 'weekend', 'world', 'travel', 'scotland', 'ireland', 'law'],
        lambda phrase: contains(name, phrase) AND (phrase <> 'front' OR source = 'catalogue')
    ) AS phrases
    FROM names
    WHERE content_key IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN len(phrases) = 0 THEN 'Other'
        WHEN phrases[1] = 'front' THEN 'News'
        ELSE upper(phrases[1][1]) || replace(phrases[1][2:], ' ', '_')
    END AS section
FROM matched
