SELECT
    userid, period_current, period_active, roll_cont_weeks,
    {section_columns}
FROM ({section_counts})
GROUP BY ALL
