-- The Sunday of every week that the account feed spans.
SELECT
    unnest(generate_series(date_trunc('week', min(dt)), max(dt), INTERVAL 7 DAYS))::DATE + 6 AS period_active
FROM account_snapshots
