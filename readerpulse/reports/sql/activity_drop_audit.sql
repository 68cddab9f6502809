SELECT
    activity_date,
    CASE
        WHEN activity_date NOT BETWEEN {run_date} - 91 AND {run_date} - 8 THEN 'outside_window'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN product IS NULL THEN 'no_product'
        WHEN product_name IS NULL THEN 'unlisted_product'
        ELSE 'kept'
    END AS reason,
    count(*) AS hits,
    count(*) - count(DISTINCT hit_id) AS repeated_hits,
    count(*) - count(*) FILTER (isfinite(time_spent_secs) AND time_spent_secs > 0) AS untimed_hits
FROM activity LEFT JOIN product_rules ON lower(product) = product_name
GROUP BY ALL
