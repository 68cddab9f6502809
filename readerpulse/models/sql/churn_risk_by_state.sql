WITH RECURSIVE weeks AS (
    SELECT userid, period_active, struct_pack(mpc_type, active_days := coalesce(active_days, 0)) AS state
    FROM (
        SELECT userid, period_active, max(print_or_digi_flag) AS mpc_type
        FROM ({active_snapshots})
        WHERE dt BETWEEN {run_date} - 91 AND {run_date} - 8
        GROUP BY ALL
    )
    LEFT JOIN (FROM ({usage_master}) WHERE product = 'All') USING (userid, period_active)
),
observed AS (
    SELECT w.state, n.state AS next_state, count(*) AS occurrences
    FROM weeks w LEFT JOIN weeks n ON n.userid = w.userid AND n.period_active = w.period_active + 7
    WHERE w.period_active < {run_date} - 8
    GROUP BY ALL
),
states AS (
    SELECT state, coalesce(sum(occurrences), 0)::BIGINT AS moves
    FROM (SELECT DISTINCT state FROM weeks) LEFT JOIN observed USING (state)
    GROUP BY ALL
),
steps AS (
    SELECT state, next_state, occurrences / moves AS chance FROM observed JOIN states USING (state)
    UNION ALL
    SELECT state, state, 1 FROM states WHERE moves = 0
),
risk AS (
    SELECT state, 0::BIGINT AS horizon_weeks, 0::DOUBLE AS churn_probability FROM states
    UNION ALL
    SELECT r.state, r.horizon_weeks + 1, sum(chance * coalesce(onward.churn_probability, 1))
    FROM risk r JOIN steps s ON s.state = r.state LEFT JOIN risk onward ON onward.state = s.next_state
    WHERE r.horizon_weeks < 52
    GROUP BY r.state, r.horizon_weeks
)
SELECT
    state.mpc_type, state.active_days, horizon_weeks, moves, churn_probability,
    sum(1 - churn_probability) OVER (PARTITION BY state ORDER BY horizon_weeks) AS expected_weeks
FROM risk JOIN states USING (state)
WHERE horizon_weeks > 0
