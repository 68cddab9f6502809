WITH wide AS ({metrics_wide}),
outcomes AS ({outcome_status})
{rollup_columns}
