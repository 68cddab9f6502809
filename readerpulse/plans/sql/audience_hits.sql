-- The listed hits of a run's twelve weeks, with all their columns.
SELECT
    *,
    {run_date} AS period_current,
    CAST(date_trunc('week', {run_date}) AS DATE) + 6 - period_active AS roll_cont_weeks
FROM ({listed_hits})
WHERE activity_date BETWEEN {run_date} - 91 AND {run_date} - 8
