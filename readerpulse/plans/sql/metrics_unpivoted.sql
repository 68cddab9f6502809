WITH entries AS (
    SELECT *, unnest(map_entries(MAP {
        'Active Days': active_days, 'Weekend': weekend, 'Weekend_pct': weekend_pct, 'Weekday': weekday,
        'Weekday_pct': weekday_pct, 'Views': views, 'Events': events, 'Search Views': views_from_search,
        'Comments': comments, 'Shares': shares, 'Favourite Adds': favourite_adds,
        'Favourite Removes': favourite_removes, 'Video Starts': video_starts,
        'Video Completes': video_completes, 'Dwell_time': dwell_mins
    })) AS metric
    FROM ({window_usage})
)
SELECT
    userid, period_current, device, device_type, product_usage_duration, product, recency,
    metric.key AS metric_name, metric.value AS metric_value
FROM entries
WHERE metric.value > 0
