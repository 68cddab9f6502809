WITH matches AS (
    SELECT
        source, content_key,
        unnest(if(len(phrases) = 0, ['none'], phrases)) AS phrase,
        coalesce(phrases[1], 'none') AS winning_phrase
    FROM ({section_matches})
    WHERE source = 'reference' OR dt BETWEEN {run_date} - 150 AND {run_date} - 8
)
SELECT source, phrase, winning_phrase, count(*) AS source_rows, count(DISTINCT content_key) AS articles
FROM matches
GROUP BY ALL
