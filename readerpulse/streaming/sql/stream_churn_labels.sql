WITH weeks AS (
    SELECT userid, period_active, max(mpc) AS mpc_current, max(print_or_digi_flag) AS mpc_type_current
    FROM ({active_snapshots})
    GROUP BY ALL
)
SELECT w.*, (n.userid IS NULL)::BIGINT AS outcome_churn
FROM weeks w LEFT JOIN weeks n ON n.userid = w.userid AND n.period_active = w.period_active + 7
WHERE w.period_active + 7 <= (SELECT max(dt) FROM account_snapshots)
