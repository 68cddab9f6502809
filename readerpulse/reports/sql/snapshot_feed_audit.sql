WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM account_snapshots
),
eligible AS ({eligible_snapshots}),
days AS (
    SELECT
        dt,
        (SELECT count(*) FROM account_snapshots s WHERE s.dt = c.dt) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM account_snapshots) s WHERE s.dt = c.dt) AS distinct_rows,
        (SELECT count(*) FROM eligible e WHERE e.dt = c.dt) AS eligible_rows,
        (SELECT count(*) FROM eligible e WHERE e.dt = c.dt AND start_date IS NULL) AS unreadable_dates,
        (SELECT count(DISTINCT userid) FROM eligible e WHERE e.dt = c.dt AND is_active) AS active_subscribers
    FROM calendar c
)
SELECT
    dt, row_count,
    row_count - distinct_rows AS repeated_rows,
    row_count - eligible_rows AS ineligible_rows,
    unreadable_dates, active_subscribers,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count - distinct_rows >= 0.25 * row_count THEN 'doubled'
        WHEN active_subscribers
            < (SELECT 0.8 * max(p.active_subscribers) FROM days p WHERE d.dt - p.dt BETWEEN 1 AND 7) THEN 'short'
        ELSE 'ok'
    END AS verdict
FROM days d
