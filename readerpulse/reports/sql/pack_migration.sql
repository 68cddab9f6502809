WITH packs AS (SELECT userid, period_active, max(mpc) AS mpc FROM ({active_snapshots}) GROUP BY ALL),
days AS (SELECT DISTINCT userid, period_active, activity_date FROM ({listed_hits})),
moves AS (
    SELECT
        b.userid, b.period_active, a.mpc AS from_mpc, b.mpc AS to_mpc,
        count(*) FILTER (d.period_active - b.period_active IN (-14, -7)) AS days_before,
        count(*) FILTER (d.period_active - b.period_active IN (7, 14)) AS days_after
    FROM packs a
    JOIN packs b ON a.userid = b.userid AND a.period_active + 7 = b.period_active AND a.mpc <> b.mpc
    LEFT JOIN days d ON d.userid = b.userid
    GROUP BY ALL
)
SELECT
    from_mpc, to_mpc, count(*) AS moves, count(DISTINCT userid) AS users,
    avg(days_before) AS mean_days_before, avg(days_after) AS mean_days_after
FROM moves
GROUP BY ALL
