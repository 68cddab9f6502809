"""Reports on data quality, subscriptions, churn and readership."""
