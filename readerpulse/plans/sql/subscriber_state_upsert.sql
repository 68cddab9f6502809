SELECT DISTINCT ON (userid)
    userid, dt AS last_dt, is_active, mpc, print_or_digi_flag,
    min(dt) FILTER (is_active) OVER (PARTITION BY userid) AS first_active,
    max(dt) FILTER (is_active) OVER (PARTITION BY userid) AS last_active
FROM ({eligible_snapshots})
ORDER BY userid, dt DESC, is_active DESC, mpc DESC, print_or_digi_flag DESC
