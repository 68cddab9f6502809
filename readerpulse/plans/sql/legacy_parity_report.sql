WITH new_counts AS (UNPIVOT ({section_windows}) ON COLUMNS('_articles$') INTO NAME column_name VALUE n),
old_counts AS (UNPIVOT ({section_windows_legacy}) ON COLUMNS('_articles$') INTO NAME column_name VALUE o),
pairs AS (
    SELECT userid, product_usage_duration, column_name, coalesce(n, 0) AS new_count, coalesce(o, 0) AS old_count
    FROM new_counts FULL JOIN old_counts USING (userid, product_usage_duration, column_name)
)
SELECT
    product_usage_duration, column_name,
    count(DISTINCT userid) AS users,
    count(*) FILTER (new_count <> old_count) AS users_differing,
    sum(new_count)::BIGINT AS new_total,
    sum(old_count)::BIGINT AS legacy_total,
    max(abs(new_count - old_count)) AS max_difference
FROM pairs
GROUP BY ALL
