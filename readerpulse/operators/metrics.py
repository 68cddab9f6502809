"""Engagement binning: Low, Medium and High thresholds, and binned metrics in long and wide format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import HIGH_PERCENTILE, LOW_PERCENTILE, METRICS, Metric
from readerpulse.functions.numbers import engagement_bin
from readerpulse.operators.joins import lookup_join
from readerpulse.operators.percentiles import exact_percentiles
from readerpulse.operators.periods import USER_WINDOW_KEYS
from readerpulse.operators.usage import with_device_columns

THRESHOLD_PERCENTS = {
    "metric_value_low_pct": LOW_PERCENTILE,
    "metric_value_high_pct": HIGH_PERCENTILE,
}

# Readers are ranked within the same run, window and product. The product determines the device columns.
_PEER_GROUP_KEYS = ("product", "product_usage_duration", "period_current")
_SEGMENT_KEYS = [
    "period_current",
    "device",
    "device_type",
    "product_usage_duration",
    "product",
]


def unpivot_metrics(
    usage: DataFrame, id_cols: Sequence[str], metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Unpivot usage into ``metric_name`` and ``metric_value`` rows, keeping zeros and nulls."""
    renamed = usage.selectExpr(
        *id_cols, *(f"double({metric.column}) AS `{metric.name}`" for metric in metrics)
    )
    return renamed.unpivot(list(id_cols), None, "metric_name", "metric_value")


def unpivot_positive_metrics(
    window_usage: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Unpivot windowed usage to long format and keep the positive values, since only those are ranked."""
    return unpivot_metrics(
        window_usage, ["userid", *_SEGMENT_KEYS, "recency"], metrics
    ).where("metric_value > 0")


def metric_thresholds(long_metrics: DataFrame) -> DataFrame:
    """Compute exact bin thresholds per window, product and metric from :func:`unpivot_positive_metrics` output."""
    thresholds = exact_percentiles(
        long_metrics,
        ["metric_name", *_PEER_GROUP_KEYS],
        "metric_value",
        THRESHOLD_PERCENTS,
    )
    return with_device_columns(thresholds).selectExpr(
        *_SEGMENT_KEYS, "metric_name", "size AS users", *THRESHOLD_PERCENTS
    )


def with_bins(
    long_metrics: DataFrame,
    thresholds: DataFrame,
    peers: Sequence[str] = _PEER_GROUP_KEYS,
) -> DataFrame:
    """Add both thresholds and ``metric_value_bin`` to long-format metrics, or nulls where no thresholds match."""
    join_keys = [*peers, "metric_name"]
    threshold_lookup = thresholds.select(*join_keys, *THRESHOLD_PERCENTS)
    has_thresholds = F.col("metric_value_low_pct").isNotNull()
    return lookup_join(
        long_metrics, threshold_lookup, join_keys, "left", spread_by=["userid"]
    ).select(
        *long_metrics.columns,
        *THRESHOLD_PERCENTS,
        F.when(
            has_thresholds, engagement_bin("metric_value", *THRESHOLD_PERCENTS)
        ).alias("metric_value_bin"),
    )


def metrics_binned(window_usage: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each reader's positive metrics with their thresholds and bins."""
    return with_bins(unpivot_positive_metrics(window_usage), thresholds)


def metrics_wide(window_usage: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per reader, window and product, with the value and bin of each metric.

    Only the small thresholds table is pivoted, which avoids shuffling the reader rows. A null or
    non-positive metric gets value 0 and bin Low.
    """
    pivoted_thresholds = thresholds.groupBy(*_PEER_GROUP_KEYS).agg(
        *(
            F.expr(
                f"max(if(metric_name = '{metric.name}', {threshold_col}, NULL)) AS {metric.prefix}_{suffix}"
            )
            for metric in METRICS
            for suffix, threshold_col in zip(("low", "high"), THRESHOLD_PERCENTS)
        )
    )
    metric_cols = []
    for metric in METRICS:
        column, prefix = metric.column, metric.prefix
        metric_cols.append(F.expr(f"double(greatest({column}, 0)) AS {prefix}_value"))
        metric_cols.append(
            engagement_bin(column, f"{prefix}_low", f"{prefix}_high").alias(
                f"{prefix}_cat"
            )
        )
    return lookup_join(
        window_usage, pivoted_thresholds, _PEER_GROUP_KEYS, "left", spread_by=["userid"]
    ).select(
        *USER_WINDOW_KEYS, "device", "device_type", "product", "recency", *metric_cols
    )
