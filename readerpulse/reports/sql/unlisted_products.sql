WITH hidden AS (
    SELECT userid FROM ({outcome_status}) WHERE product_usage_duration = 'Recent 12 week usage'
    EXCEPT
    SELECT userid FROM ({audience_hits})
),
products AS (
    SELECT
        lower(product) AS product_name,
        count(*) AS hits,
        count(DISTINCT customer_id) AS users,
        min(activity_date) AS first_seen,
        max(activity_date) AS last_seen,
        count(DISTINCT hidden.userid) AS hidden_subscribers
    FROM activity LEFT JOIN hidden ON customer_id = hidden.userid
    WHERE activity_date BETWEEN {run_date} - 91 AND {run_date} - 8
        AND customer_id IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT *, trim(product_name, ' ') IN (SELECT product_name FROM product_rules) AS listed_if_trimmed
FROM products ANTI JOIN product_rules USING (product_name)
