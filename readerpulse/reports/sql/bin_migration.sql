WITH moves AS (
    SELECT
        product_usage_duration, metric_name,
        coalesce(a.metric_value_bin, 'No usage') AS from_bin,
        coalesce(b.metric_value_bin, 'No usage') AS to_bin,
        count(*) AS users
    FROM (FROM ({metrics_binned:2024-01-29}) WHERE product = 'All') a
    FULL JOIN (FROM ({metrics_binned:2024-02-05}) WHERE product = 'All') b
        USING (userid, product_usage_duration, metric_name)
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY product_usage_duration, metric_name, from_bin) AS share
FROM moves
