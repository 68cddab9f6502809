WITH outcomes AS ({outcome_status}),
binned AS ({metrics_binned})
{dash_columns}
