WITH spells AS (
    SELECT mpc_type, is_ended, spell_end - spell_start + 1 AS duration_days
    FROM ({subscription_spells})
    WHERE spell_start >= (SELECT min(dt) FROM account_snapshots) + 7
),
steps AS (
    SELECT
        d.mpc_type, d.duration_days,
        count(*) AS at_risk,
        count(*) FILTER (s.duration_days = d.duration_days AND is_ended) AS ended,
        count(*) FILTER (s.duration_days = d.duration_days AND NOT is_ended) AS censored
    FROM (SELECT DISTINCT mpc_type, duration_days FROM spells) d
    JOIN spells s ON s.mpc_type = d.mpc_type AND s.duration_days >= d.duration_days
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY mpc_type ORDER BY duration_days) AS survival
FROM steps
