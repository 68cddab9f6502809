-- Each step carries all placements so far, and the steps end when one adds none.
WITH RECURSIVE views AS (
    SELECT DISTINCT userid, session_id, content_id
    FROM ({audience_hits})
    WHERE event_type = '0' AND session_id <> '' AND content_id <> ''
),
weights AS (
    SELECT a.content_id, b.content_id AS neighbour, count(*) AS weight
    FROM views a JOIN views b USING (userid, session_id)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
),
known AS (SELECT content_key AS content_id, section FROM ({content_sections}) WHERE section <> 'Other'),
placed AS (
    SELECT 0::BIGINT AS step, content_id, section, 0::BIGINT AS found_in_round, 0::BIGINT AS support FROM known
    UNION ALL (
        WITH winners AS (
            SELECT DISTINCT ON (w.content_id)
                step + 1 AS next_step, w.content_id, section, step + 1 AS found, sum(weight)::BIGINT AS total
            FROM weights w JOIN placed p ON p.content_id = w.neighbour
            WHERE w.content_id NOT IN (SELECT content_id FROM placed)
            GROUP BY step, w.content_id, section
            ORDER BY w.content_id, total DESC, section
        )
        SELECT * FROM winners
        UNION ALL
        SELECT * REPLACE (step + 1 AS step) FROM placed WHERE EXISTS (FROM winners)
    )
)
SELECT content_id, section AS inferred_section, found_in_round, support
FROM (SELECT content_id FROM views EXCEPT SELECT content_id FROM known)
LEFT JOIN (FROM placed WHERE step = found_in_round) USING (content_id)
