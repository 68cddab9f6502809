SELECT
    userid, period_current, product_usage_duration,
    {section_columns}
FROM ({section_counts})
JOIN ({usage_windows}) ON roll_cont_weeks BETWEEN 14 AND reach
GROUP BY ALL
