-- The outcomes with the 84-day rows mislabelled as one week.
SELECT * REPLACE (replace(product_usage_duration, 'All', 'Recent 1 week usage') AS product_usage_duration)
FROM ({outcome_status})
