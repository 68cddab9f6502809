WITH outcomes AS ({outcome_status_legacy}),
binned AS (SELECT * FROM ({metrics_binned}) WHERE NOT (product = 'All' AND metric_name = 'Dwell_time'))
{dash_columns}
