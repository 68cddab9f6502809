WITH wide AS (
    SELECT * REPLACE (
        if(product = 'All', 0, dwell_time_value) AS dwell_time_value,
        if(product = 'All', '1 - Low', dwell_time_cat) AS dwell_time_cat
    )
    FROM ({metrics_wide})
),
outcomes AS ({outcome_status_legacy})
{rollup_columns}
