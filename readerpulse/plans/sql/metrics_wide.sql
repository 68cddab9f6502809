WITH readers AS (
    SELECT
        userid, period_current, product_usage_duration, device, device_type, product, recency,
        map_from_entries(list((metric_name, metric_value))) AS value,
        map_from_entries(list((metric_name, metric_value_bin))) AS bin
    FROM ({metrics_binned})
    GROUP BY ALL
)
SELECT
    * EXCLUDE (value, bin),
    coalesce(value['Active Days'], 0) AS act_days_value,
    coalesce(bin['Active Days'], '1 - Low') AS act_days_cat,
    coalesce(value['Weekend'], 0) AS weekend_value,
    coalesce(bin['Weekend'], '1 - Low') AS weekend_cat,
    coalesce(value['Weekday'], 0) AS weekday_value,
    coalesce(bin['Weekday'], '1 - Low') AS weekday_cat,
    coalesce(value['Weekend_pct'], 0) AS weekend_pct_value,
    coalesce(bin['Weekend_pct'], '1 - Low') AS weekend_pct_cat,
    coalesce(value['Weekday_pct'], 0) AS weekday_pct_value,
    coalesce(bin['Weekday_pct'], '1 - Low') AS weekday_pct_cat,
    coalesce(value['Events'], 0) AS events_value,
    coalesce(bin['Events'], '1 - Low') AS events_cat,
    coalesce(value['Views'], 0) AS views_value,
    coalesce(bin['Views'], '1 - Low') AS views_cat,
    coalesce(value['Dwell_time'], 0) AS dwell_time_value,
    coalesce(bin['Dwell_time'], '1 - Low') AS dwell_time_cat,
    coalesce(value['Search Views'], 0) AS search_views_value,
    coalesce(bin['Search Views'], '1 - Low') AS search_views_cat,
    coalesce(value['Comments'], 0) AS comments_value,
    coalesce(bin['Comments'], '1 - Low') AS comments_cat,
    coalesce(value['Shares'], 0) AS shares_value,
    coalesce(bin['Shares'], '1 - Low') AS shares_cat,
    coalesce(value['Video Starts'], 0) AS video_starts_value,
    coalesce(bin['Video Starts'], '1 - Low') AS video_starts_cat,
    coalesce(value['Video Completes'], 0) AS video_completes_value,
    coalesce(bin['Video Completes'], '1 - Low') AS video_completes_cat,
    coalesce(value['Favourite Adds'], 0) AS favourite_adds_value,
    coalesce(bin['Favourite Adds'], '1 - Low') AS favourite_adds_cat,
    coalesce(value['Favourite Removes'], 0) AS favourite_removes_value,
    coalesce(bin['Favourite Removes'], '1 - Low') AS favourite_removes_cat
FROM readers
