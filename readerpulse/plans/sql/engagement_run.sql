SELECT 'usage_master' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS user_count
FROM ({usage_master})
UNION ALL SELECT 'window_usage', count(*), count(DISTINCT userid) FROM ({window_usage})
UNION ALL SELECT 'metrics_binned', count(*), count(DISTINCT userid) FROM ({metrics_binned})
UNION ALL SELECT 'metrics_wide', count(*), count(DISTINCT userid) FROM ({metrics_wide})
UNION ALL SELECT 'outcome_status', count(*), count(DISTINCT userid) FROM ({outcome_status})
UNION ALL SELECT 'content_sections', count(*), NULL FROM ({content_sections})
UNION ALL SELECT 'section_counts', count(*), count(DISTINCT userid) FROM ({section_counts})
UNION ALL SELECT 'section_windows', count(*), count(DISTINCT userid) FROM ({section_windows})
UNION ALL SELECT 'dash_metrics', count(*), count(DISTINCT userid) FROM ({dash_metrics})
UNION ALL
SELECT unnest(['engagement_rollup', 'engagement_current']), count(*), count(DISTINCT userid)
FROM ({engagement_rollup})
UNION ALL
SELECT unnest(['section_rollup', 'section_current']), count(*), count(DISTINCT userid)
FROM ({section_rollup})
