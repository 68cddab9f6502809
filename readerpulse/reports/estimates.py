"""Approximate reports with known error bounds, using sketches whose size does not grow with the audience."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import (
    DEFAULT_RUN_DATE,
    HIGH_PERCENTILE,
    LOW_PERCENTILE,
    METRICS,
)
from readerpulse.functions.hits import IS_ARTICLE_VIEW, IS_VIEW, VALID_DWELL_SECS
from readerpulse.operators.grouping import with_total_rows
from readerpulse.operators.periods import expand_to_windows
from readerpulse.plans.run_plan import RunPlan
from readerpulse.storage.warehouse import Warehouse

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KiB.
REACH_PRECISION = 14

# Maps each distinct count in the reach summaries to its source column.
REACH_COLUMNS = {"users": "userid", "sessions": "session_id", "articles": "content_id"}

# An article needs a view share of at least 1 / divisor. The counters overestimate by at most 0.035 percent.
TOP_ARTICLE_SHARE_DIVISOR = 1000
TOP_ARTICLE_COUNTERS = 10_000


def approx_metric_thresholds(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the thresholds between the Low, Medium and High bins, with at most 0.05 percent rank error."""
    percentiles_sql = f"array({LOW_PERCENTILE / 100}, {HIGH_PERCENTILE / 100})"
    summaries_sql = ", ".join(
        f"struct('{metric.name}' AS metric_name, count_if({metric.column} > 0) AS users,"
        f" percentile_approx(if({metric.column} > 0, double({metric.column}), NULL), {percentiles_sql},"
        f" {QUANTILE_ACCURACY}) AS cuts)"
        for metric in METRICS
    )
    group_keys = ["product_usage_duration", "product"]
    return (
        RunPlan.open(spark, data_dir, run_date)
        .window_usage.groupBy(*group_keys)
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(*group_keys, "inline(summaries)")
        .where("users > 0")
        .selectExpr(
            *group_keys,
            "metric_name",
            "users",
            "cuts[0] AS metric_value_low_pct",
            "cuts[1] AS metric_value_high_pct",
        )
    )


def reach_summaries(audience: DataFrame) -> DataFrame:
    """Compute hit counts and mergeable HLL sketches of readers, sessions and articles per week and product."""
    # Hash the values first, because the sketch ignores empty strings.
    sketches = (
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {REACH_PRECISION}) AS {name}"
        for name, column in REACH_COLUMNS.items()
    )
    grouped_hits = audience.groupBy("period_active", "roll_cont_weeks", "product_name")
    return grouped_hits.agg(F.count("*").alias("events"), *map(F.expr, sketches))


def window_reach(summaries: DataFrame) -> DataFrame:
    """Merge :func:`reach_summaries` into estimates for each window, per product and across all products."""
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in REACH_COLUMNS
    )
    return (
        with_total_rows(expand_to_windows(summaries), "product_name")
        .groupBy("product_usage_duration", "product_name")
        .agg(F.sum("events").alias("events"), *map(F.expr, estimates))
    )


def approx_window_reach(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store weekly sketches and use them to estimate distinct readers, sessions and articles per window and product."""
    summaries = reach_summaries(RunPlan.open(spark, data_dir, run_date).audience)
    return window_reach(
        Warehouse(spark, output_dir).replace("reach_summaries", summaries)
    )


def approx_dwell_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate page view dwell time quantiles by week and device, to help detect broken timers."""
    views = RunPlan.open(spark, data_dir, run_date).audience.where(
        f"{IS_VIEW} AND {VALID_DWELL_SECS} IS NOT NULL"
    )
    return (
        with_total_rows(views, "device")
        .groupBy("period_active", "device")
        .agg(
            F.count("*").alias("views"),
            F.percentile_approx(
                "time_spent_secs", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("secs"),
            F.max("time_spent_secs").alias("max_secs"),
        )
        .selectExpr(
            "period_active",
            "device",
            "views",
            "secs[0] AS p50_secs",
            "secs[1] AS p90_secs",
            "secs[2] AS p99_secs",
            "max_secs",
        )
    )


def approx_top_articles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return articles with at least 0.1 percent of a week's views, using a fixed-size top-k sketch per week.

    Counts are never underestimated, so there are no false negatives. Articles just below the threshold may appear.
    """
    top_k_sql = f"approx_top_k(content_id, {2 * TOP_ARTICLE_SHARE_DIVISOR}, {TOP_ARTICLE_COUNTERS})"
    return (
        RunPlan.open(spark, data_dir, run_date)
        .audience.where(IS_ARTICLE_VIEW)
        .groupBy("period_active")
        .agg(F.expr(f"{top_k_sql} AS candidates"), F.count("*").alias("week_views"))
        .selectExpr(
            "period_active", "inline(candidates) AS (content_id, views)", "week_views"
        )
        .where(f"{TOP_ARTICLE_SHARE_DIVISOR} * views >= week_views")
    )
