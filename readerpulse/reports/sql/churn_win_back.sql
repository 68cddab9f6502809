WITH weeks AS (SELECT userid, period_active, max(print_or_digi_flag) AS mpc_type FROM ({active_snapshots}) GROUP BY ALL),
reading AS (SELECT DISTINCT userid, period_active FROM ({listed_hits})),
lapses AS (
    SELECT
        mpc_type,
        EXISTS (FROM reading r WHERE r.userid = w.userid AND r.period_active = w.period_active + 7) AS kept_reading,
        (
            SELECT min(n.period_active - w.period_active) // 7 - 1
            FROM weeks n
            WHERE n.userid = w.userid AND n.period_active - w.period_active BETWEEN 7 AND 35
        ) AS weeks_away
    FROM weeks w
    WHERE period_active + 35 <= (SELECT max(dt) FROM account_snapshots)
)
SELECT
    mpc_type, kept_reading,
    count(*) AS lapses,
    count(weeks_away) AS won_back,
    count(weeks_away) / count(*) AS win_back_rate,
    avg(weeks_away) AS mean_weeks_away
FROM lapses
WHERE weeks_away IS NULL OR weeks_away > 0
GROUP BY ALL
