"""The dashboard's long-format table of subscriber metrics, and its summary views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import ACTIVE_DAYS, METRICS, NO_USAGE
from readerpulse.functions.accounts import DIGITAL_PACK_TYPES
from readerpulse.functions.numbers import rounded_share
from readerpulse.operators.metrics import unpivot_metrics, with_bins
from readerpulse.operators.outcomes import filter_recent_outcomes
from readerpulse.operators.periods import USER_WINDOW_KEYS

_SUBSCRIBER_KEYS = [
    *USER_WINDOW_KEYS,
    "mpc_current",
    "mpc_type_current",
    "outcome_churn",
]
_PRODUCT_KEYS = ["device", "device_type", "product"]
_WINDOW_KEYS = ["period_current", "product_usage_duration"]
_BIN_KEYS = ["metric_name", "metric_value_bin"]


def dash_metrics(
    outcomes: DataFrame, window_usage: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return each subscriber's binned metrics per window, or a single 'No usage' row if they have none.

    Subscribers are joined to their usage before it is unpivoted, so the long table is never shuffled.
    """
    # Use a sort-merge join: broadcasting the usage would run the whole fan-out in the few tasks that read subscribers.
    usage = filter_recent_outcomes(outcomes).join(
        window_usage.hint("merge"), USER_WINDOW_KEYS, "left"
    )
    long_metrics = unpivot_metrics(usage, [*_SUBSCRIBER_KEYS, *_PRODUCT_KEYS]).where(
        f"metric_value > 0 OR (product IS NULL AND metric_name = '{ACTIVE_DAYS.name}')"
    )
    return with_bins(long_metrics, thresholds).selectExpr(
        *_SUBSCRIBER_KEYS,
        *(f"coalesce({column}, '{NO_USAGE}') AS {column}" for column in _PRODUCT_KEYS),
        f"if(product IS NULL, '{NO_USAGE}', metric_name) AS metric_name",
        "coalesce(metric_value, 0) AS metric_value",
        f"coalesce(metric_value_bin, '{NO_USAGE}') AS metric_value_bin",
    )


def product_view(dashboard: DataFrame) -> DataFrame:
    """Compute mean metric values and counts of users and non-users by product and bin."""
    # A subscriber has one row per product and metric, so the row count equals the user count.
    return _summary_view(dashboard, _PRODUCT_KEYS, users="count(*)")


def pack_view(dashboard: DataFrame) -> DataFrame:
    """Compute mean metric values and counts of users and non-users by pack and bin, across all products' rows."""
    count_condition = f"metric_name IN ('{ACTIVE_DAYS.name}', '{NO_USAGE}')"
    user_count_sql = f"count(DISTINCT if({count_condition}, userid, NULL))"
    return _summary_view(dashboard, ["mpc_current", "mpc_type_current"], user_count_sql)


def churn_rate_by_pack(dashboard: DataFrame) -> DataFrame:
    """Compute the churn rate by digital pack type and bin, counting each subscriber once per bin.

    A subscriber's metrics in each bin are shuffled as a single bitmask rather than as one row per metric.
    """
    metric_names = [NO_USAGE, *(metric.name for metric in METRICS)]
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit}L" for bit, name in enumerate(metric_names)
    )
    metric_bit = f"CASE metric_name {when_clauses} ELSE raise_error(concat('Unknown metric ', metric_name)) END"
    group_cols = [*_WINDOW_KEYS, "mpc_type_current", "metric_value_bin"]
    subscriber_bins = (
        dashboard.groupBy(*group_cols, "userid", "outcome_churn")
        .agg(F.expr(f"bit_or({metric_bit}) AS metrics"))
        .select("*", F.posexplode(F.lit(metric_names)).alias("bit", "metric_name"))
        .where("bit_get(metrics, bit) = 1")
    )
    return _digital_churn_rates(subscriber_bins, "mpc_type_current").withColumnRenamed(
        "mpc_type_current", "mpc_type"
    )


def churn_rate_by_product(dashboard: DataFrame) -> DataFrame:
    """Compute the churn rate of digital subscribers by product and bin."""
    return _digital_churn_rates(dashboard, "product")


def _summary_view(
    dashboard: DataFrame, dimensions: Sequence[str], users: str
) -> DataFrame:
    """Compute each group's mean and user count in one aggregation, then explode them into separate rows."""
    group_cols = [*_WINDOW_KEYS, *dimensions]
    metric_map_sql = f"""
        CASE metric_name
            WHEN '{NO_USAGE}' THEN map(metric_name, users)
            WHEN '{ACTIVE_DAYS.name}' THEN map(metric_name, mean, 'Users', users)
            ELSE map(metric_name, mean)
        END"""
    return (
        dashboard.groupBy(*group_cols, *_BIN_KEYS)
        .agg(F.expr("avg(metric_value) AS mean"), F.expr(f"double({users}) AS users"))
        .selectExpr(
            *group_cols,
            "metric_value_bin",
            f"explode({metric_map_sql}) AS (metric_name, value)",
        )
        .select(*group_cols, *_BIN_KEYS, "value")
    )


def _digital_churn_rates(subscriber_bins: DataFrame, dimension: str) -> DataFrame:
    """Compute churn rates to three decimals from one row per group and subscriber. Omits groups with no churners."""
    return (
        subscriber_bins.where(F.col("mpc_type_current").isin(*DIGITAL_PACK_TYPES))
        .groupBy(*_WINDOW_KEYS, dimension, *_BIN_KEYS)
        .agg(
            F.expr("count(*) AS subscribers"), F.expr("sum(outcome_churn) AS churners")
        )
        .where("churners > 0")
        .select(
            F.col("period_current").alias("period"),
            "product_usage_duration",
            dimension,
            *_BIN_KEYS,
            (rounded_share("churners", "subscribers", scale=1000) / 1000).alias(
                "outcome_churn_rate"
            ),
        )
    )
