WITH paying AS (SELECT userid, dt, max(print_or_digi_flag) AS mpc_type FROM ({active_snapshots}) GROUP BY ALL),
reading AS (SELECT userid, activity_date AS dt, count(*) AS day_hits FROM ({listed_hits}) GROUP BY ALL)
SELECT
    dt, mpc_type,
    count(*) AS subscribers,
    count(day_hits) AS readers,
    coalesce(sum(day_hits), 0)::BIGINT AS hits,
    readers / subscribers AS reach
FROM paying LEFT JOIN reading USING (userid, dt)
GROUP BY dt, mpc_type
