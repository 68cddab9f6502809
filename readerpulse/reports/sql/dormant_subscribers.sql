WITH hits AS ({listed_hits}),
last_hits AS (
    SELECT DISTINCT ON (userid) userid, activity_date, product_name
    FROM hits
    WHERE activity_date < {run_date} - 35
    ORDER BY userid, activity_date DESC, hit_time DESC, product_name
)
SELECT
    userid, mpc_current, mpc_type_current, tenure_days,
    activity_date AS last_active,
    {run_date} - activity_date AS days_idle,
    product_name AS last_product
FROM ({outcome_status}) LEFT JOIN last_hits USING (userid)
WHERE product_usage_duration = 'Recent 4 week usage'
    AND outcome_churn = 0
    AND mpc_type_current IN ('Digital', 'Digi-Print')
    AND userid NOT IN (SELECT userid FROM hits WHERE {run_date} - activity_date BETWEEN 8 AND 35)
