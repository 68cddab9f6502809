"""Models trained on engagement data: churn, forecasts, segments, recommendations and graphs."""
