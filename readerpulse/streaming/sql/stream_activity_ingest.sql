WITH hits AS (SELECT * EXCLUDE (load_date), min(load_date) AS first_load FROM activity GROUP BY ALL)
SELECT
    activity_date,
    if(customer_id IS NOT NULL AND product_name IS NOT NULL, 'clean', 'quarantine') AS destination,
    count(*) AS hits,
    count(*) FILTER (first_load > activity_date + 1) AS late_hits,
    count(DISTINCT customer_id) AS users
FROM hits LEFT JOIN product_rules ON lower(product) = product_name
GROUP BY ALL
