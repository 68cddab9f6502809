"""Subscriber engagement and churn analytics for news publishers, on Apache Spark."""

__version__ = "0.1.0"
