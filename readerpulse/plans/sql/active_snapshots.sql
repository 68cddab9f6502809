-- The rows of active paid contracts, with the Sunday of their week.
SELECT *, CAST(date_trunc('week', dt) AS DATE) + 6 AS period_active
FROM ({eligible_snapshots})
WHERE is_active
