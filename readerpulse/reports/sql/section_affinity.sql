WITH weights AS (
    SELECT userid, final_section, sum(art_cnt) AS weight
    FROM ({section_counts})
    WHERE final_section <> 'Other' AND art_cnt > 0
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        weight / sum(weight) OVER (PARTITION BY userid) AS share,
        sum(weight) OVER (PARTITION BY final_section) / sum(weight) OVER () AS overall_share
    FROM weights
)
SELECT
    userid,
    sum(weight)::BIGINT AS articles,
    count(*) AS sections,
    first(final_section ORDER BY weight DESC, final_section) AS top_section,
    max(share) AS top_share,
    first(share / overall_share ORDER BY weight DESC, final_section) AS top_index,
    abs(sum(share * log2(share))) AS entropy
FROM shares
GROUP BY userid
