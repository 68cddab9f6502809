"""The two wide rollup tables delivered to downstream systems. No column contains nulls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import ALL, METRICS
from readerpulse.functions.sections import SECTION_COLUMNS
from readerpulse.operators.periods import USER_WINDOW_KEYS

START_DATE_SENTINEL = "9999-12-31"

# The rollups put each percentage next to its day count; the other metrics keep their order.
_LEADING_PREFIXES = ("act_days", "weekend", "weekend_pct", "weekday", "weekday_pct")
METRIC_PREFIXES = tuple(
    dict.fromkeys([*_LEADING_PREFIXES, *(metric.prefix for metric in METRICS)])
)

# Column renames applied to the section rollup.
_SECTION_ROLLUP_NAMES = {
    "c_contract_start_date": "contract_start_date",
    "c_tenure_days": "tenure_days",
    "c_tenure_months": "tenure_months",
    "c_tenure_years": "tenure_years",
    "news_review_articles": "news_review",
    "sat_review_articles": "sat_review",
    "the_game_articles": "the_game",
}

ROLLUP_SECTION_COLUMNS = tuple(
    _SECTION_ROLLUP_NAMES.get(name, name) for name in SECTION_COLUMNS.values()
)


def engagement_rollup(metrics_wide: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join the wide metrics with pack, tenure and churn label for readers subscribed during the window."""
    metric_exprs = [
        column
        for prefix in METRIC_PREFIXES
        for column in (
            f"bigint(rint({prefix}_value)) AS {prefix}_value",
            f"{prefix}_cat",
        )
    ]
    overflow_error = F.raise_error(
        F.format_string(
            "The dwell time of %s is too large; see the job broken_timers", "userid"
        )
    )
    dwell = F.when(F.col("dwell_time_value") >= 2.0**63, overflow_error).otherwise(
        F.col("dwell_time_value")
    )
    return (
        metrics_wide.join(outcomes, USER_WINDOW_KEYS)
        .withColumn("dwell_time_value", dwell)
        .selectExpr(
            "userid",
            "string(period_current) AS period_current",
            "product_usage_duration",
            "device",
            "device_type",
            "product",
            "recency",
            *metric_exprs,
            f"coalesce(string(contract_start_date), '{START_DATE_SENTINEL}') AS c_contract_start_date",
            "coalesce(tenure_days, 0) AS c_tenure_days",
            "coalesce(tenure_months, 0) AS c_tenure_months",
            "coalesce(tenure_years, 0) AS c_tenure_years",
            "mpc_current",
            "mpc_type_current",
            "outcome_churn",
        )
    )


def section_rollup(engagement: DataFrame, section_windows: DataFrame) -> DataFrame:
    """Add each reader's article count per section to the all-product rows of :func:`engagement_rollup`."""
    sections = section_windows.withColumn(
        "period_current", F.col("period_current").cast("string")
    )
    return (
        engagement.where(F.col("product") == ALL)
        .join(sections, USER_WINDOW_KEYS, "left")
        .fillna(0, list(SECTION_COLUMNS.values()))
        .withColumnsRenamed(_SECTION_ROLLUP_NAMES)
    )


def find_history_mismatches(
    engagement: DataFrame | None, sections: DataFrame | None
) -> DataFrame:
    """Count reader-windows per run whose all-product row differs between the rollups or is missing from one."""
    signed_dfs = []
    if engagement is not None:
        overall = engagement.where(F.col("product") == ALL).withColumnsRenamed(
            _SECTION_ROLLUP_NAMES
        )
        signed_dfs.append(overall.withColumn("side", F.lit(1)))
    if sections is not None:
        signed_dfs.append(
            sections.drop(*ROLLUP_SECTION_COLUMNS).withColumn("side", F.lit(-1))
        )
    combined = reduce(DataFrame.unionByName, signed_dfs)
    net_counts = combined.groupBy(*combined.drop("side").columns).agg(
        F.sum("side").alias("balance")
    )
    mismatch_expr = "count(DISTINCT userid, product_usage_duration) FILTER (WHERE balance != 0) AS mismatches"
    return net_counts.groupBy(F.to_date("period_current").alias("period_current")).agg(
        F.expr(mismatch_expr)
    )


def diff_rollups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys added, changed or removed between two versions of one run's engagement rollup."""
    join_keys = ["userid", "product_usage_duration", "product"]
    changed_bins = " + ".join(
        f"bigint(old.{prefix}_cat != new.{prefix}_cat)" for prefix in METRIC_PREFIXES
    )
    return (
        old.selectExpr(*join_keys, "struct(*) AS old")
        .join(new.selectExpr(*join_keys, "struct(*) AS new"), join_keys, "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            *join_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            " AS change_type",
            "old.events_value AS old_events",
            "new.events_value AS new_events",
            f"{changed_bins} AS changed_bins",
        )
    )
