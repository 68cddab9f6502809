WITH active AS (SELECT *, {run_date} - dt AS age FROM ({active_snapshots})),
windows AS (SELECT product_usage_duration, reach FROM ({usage_windows}) UNION ALL SELECT 'All', 91),
members AS (
    SELECT userid, product_usage_duration, max(mpc) AS mpc_current, max(print_or_digi_flag) AS mpc_type_current
    FROM active JOIN windows ON age BETWEEN 8 AND reach
    GROUP BY ALL
),
stayers AS (
    SELECT
        userid,
        1 AS stayed,
        max(start_date) FILTER (age >= 2) AS contract_start_date,
        {run_date} - min(start_date) FILTER (age >= 2) AS tenure_days
    FROM active
    WHERE age BETWEEN 1 AND 7
    GROUP BY userid
)
SELECT
    userid, {run_date} AS period_current, product_usage_duration, contract_start_date, tenure_days,
    round(tenure_days / 30.5::DOUBLE) AS tenure_months,
    round(tenure_days / 365.25::DOUBLE, 1) AS tenure_years,
    mpc_current, mpc_type_current,
    1::BIGINT AS active_current,
    (stayed IS NOT NULL)::BIGINT AS active_next,
    (stayed IS NULL)::BIGINT AS outcome_churn
FROM members LEFT JOIN stayers USING (userid)
