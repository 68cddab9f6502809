"""Names and dependencies of the tables published by the weekly run."""

from itertools import chain

# Tables depend only on earlier steps, so the tables within a step are written concurrently.
PUBLISH_STEPS = (
    ("usage_master", "outcome_status", "content_sections"),
    ("window_usage", "section_counts"),
    ("metrics_wide", "section_windows"),
    ("metrics_binned", "engagement_rollup", "dash_metrics"),
    ("engagement_current", "section_rollup"),
    ("section_current",),
)
PUBLISHED_TABLES = tuple(chain.from_iterable(PUBLISH_STEPS))
DASHBOARD_VIEWS = (
    "dash_product_view",
    "dash_pack_view",
    "churn_rate_by_pack",
    "churn_rate_by_product",
)

# History tables, which retain every run, mapped to their run date column.
HISTORIES = {
    "engagement_rollup": "period_current",
    "section_rollup": "period_current",
    "dash_product_view": "period_current",
    "dash_pack_view": "period_current",
    "churn_rate_by_pack": "period",
    "churn_rate_by_product": "period",
}

# Extracts for downstream systems, mapped to their source history table.
EXTRACTS = {
    "engagement_current": "engagement_rollup",
    "section_current": "section_rollup",
}
