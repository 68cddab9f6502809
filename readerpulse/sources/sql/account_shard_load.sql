SELECT cpn, subscription_status_code, mpc, print_or_digi_flag, contract_start_date, dt
FROM account_snapshots
WHERE dt BETWEEN {run_date} - 91 AND {run_date} - 1
