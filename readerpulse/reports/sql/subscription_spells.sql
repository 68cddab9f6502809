WITH days AS (
    SELECT
        userid, dt, max(print_or_digi_flag) AS mpc_type,
        dt - lag(dt) OVER (PARTITION BY userid ORDER BY dt) - 1 AS idle_days
    FROM ({active_snapshots})
    GROUP BY userid, dt
),
numbered AS (
    SELECT *, count(*) FILTER (idle_days IS NULL OR idle_days >= 7) OVER (PARTITION BY userid ORDER BY dt) AS spell
    FROM days
)
SELECT
    userid,
    spell AS spell_number,
    min(dt) AS spell_start,
    max(dt) AS spell_end,
    count(*) AS active_days,
    first(idle_days ORDER BY dt) AS days_away,
    first(mpc_type ORDER BY dt) AS mpc_type,
    max(dt) + 7 <= (SELECT max(dt) FROM account_snapshots) AS is_ended
FROM numbered
GROUP BY userid, spell
