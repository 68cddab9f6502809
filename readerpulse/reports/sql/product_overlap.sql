WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_usage_duration, name) AS audience
    FROM (
        SELECT DISTINCT product_usage_duration, userid, lower(product) AS name
        FROM ({window_usage})
        WHERE product <> 'All'
    )
),
pairs AS (
    SELECT
        product_usage_duration, a.name AS product_a, b.name AS product_b,
        a.audience AS users_a, b.audience AS users_b, count(*) AS users_both
    FROM members a JOIN members b USING (product_usage_duration, userid)
    WHERE a.name < b.name
    GROUP BY ALL
)
SELECT *, users_both / (users_a + users_b - users_both) AS jaccard FROM pairs
