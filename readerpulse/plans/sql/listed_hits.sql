-- Signed-in hits on listed products, of any date.
SELECT
    a.* RENAME (customer_id AS userid),
    r.product_name,
    r.forced_section,
    CAST(date_trunc('week', activity_date) AS DATE) + 6 AS period_active,
    isodow(activity_date) >= 6 AS is_weekend,
    CASE WHEN isfinite(time_spent_secs) AND time_spent_secs > 0 THEN time_spent_secs END AS timed_secs,
    CASE
        WHEN regexp_matches(product_name, '(iphone|android|ios) app') THEN 'Mobile'
        WHEN regexp_matches(product_name, 'ipad|android tablet|kindle') THEN 'Tablet'
        WHEN product_name = '' THEN 'Unknown'
        ELSE 'Desktop'
    END AS device,
    CASE
        WHEN contains(product_name, 'iphone') THEN 'IPhone'
        WHEN contains(product_name, 'android') THEN 'Android'
        WHEN contains(product_name, 'ios app') THEN 'IPhone'
        WHEN contains(product_name, 'ipad') THEN 'IPad'
        WHEN contains(product_name, 'kindle') THEN 'Kindle'
        WHEN product_name = '' THEN 'Unknown'
        ELSE 'Website'
    END AS device_type
FROM activity a
JOIN product_rules r ON lower(a.product) = r.product_name
WHERE customer_id IS NOT NULL
