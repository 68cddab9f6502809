SELECT
    cpn AS userid, dt, mpc, print_or_digi_flag,
    subscription_status_code IS NOT DISTINCT FROM 'Active' AS is_active,
    CASE
        WHEN regexp_matches(contract_start_date, '^\d{4}-\d{2}-\d{2}') AND contract_start_date >= '0001'
        THEN try_cast(left(contract_start_date, 10) AS DATE)
    END AS start_date
FROM account_snapshots
WHERE cpn IS NOT NULL
    AND left(mpc, 2) IN ('MP', 'TI')
    AND print_or_digi_flag IN ('Digital', 'Digi-Print', 'Print')
    AND contract_start_date <> ''
