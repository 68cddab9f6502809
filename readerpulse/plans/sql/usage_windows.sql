-- The four windows, how far back each reaches, and the day counts that make 100 percent.
SELECT 'Recent ' || weeks || ' week usage' AS product_usage_duration, 7 * weeks + 7 AS reach, weekend_days, week_days
FROM (VALUES (1, 2, 5), (2, 4, 10), (4, 8, 20), (12, 26, 65)) AS w (weeks, weekend_days, week_days)
