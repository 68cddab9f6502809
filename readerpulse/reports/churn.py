"""Churn reports by subscriber segment, and at-risk subscriber lists for the retention team."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import (
    ACTIVE_DAYS,
    ALL,
    DEFAULT_RUN_DATE,
    FOUR_WEEKS,
    LATEST_WEEK_OFFSET,
    NO_USAGE,
    ONE_WEEK,
    TWELVE_WEEKS,
)
from readerpulse.functions.accounts import DIGITAL_PACK_TYPES
from readerpulse.functions.calendar import days_between
from readerpulse.functions.devices import DEVICES
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.grouping import with_total_rows
from readerpulse.operators.metrics import (
    metric_thresholds,
    unpivot_positive_metrics,
    with_bins,
)
from readerpulse.operators.outcomes import outcome_status, filter_recent_outcomes
from readerpulse.operators.percentiles import exact_percentiles
from readerpulse.operators.periods import USER_WINDOW_KEYS, distinct_keys_per_window
from readerpulse.operators.ranking import with_global_row_number
from readerpulse.plans.run_plan import OverallRunPlan, RunPlan
from readerpulse.storage.scratch import materialize

# Minimum tenure in days for each band, in descending order.
TENURE_BANDS = {"1095+": 1095, "365-1094": 365, "90-364": 90, "0-89": 0}

# A decline is only reported for readers who had at least this many active days before it.
WATCHLIST_MIN_EARLIER_DAYS = 8

_SUBSCRIBER_KEYS = ["userid", "product_usage_duration"]


def churn_by_tenure(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute churn rates by tenure band and active-days bin.

    Tenure is measured within the window. The outcome table's tenure is null for churners and would leak the label.
    """
    plan = OverallRunPlan.open(spark, data_dir, run_date)
    subscribers = filter_recent_outcomes(
        outcome_status(plan.contracts, with_window_tenure=True)
    )
    active_days = materialize(
        unpivot_positive_metrics(plan.window_usage, [ACTIVE_DAYS]), "active_days"
    )
    bins = with_bins(
        active_days, materialize(metric_thresholds(active_days), "metric_thresholds")
    )

    band_cases = " ".join(
        f"WHEN window_tenure_days >= {days} THEN '{band}'"
        for band, days in TENURE_BANDS.items()
    )
    segment_keys = [
        "product_usage_duration",
        F.expr(f"CASE {band_cases} ELSE 'Unknown' END AS tenure_band"),
        F.expr(f"coalesce(metric_value_bin, '{NO_USAGE}') AS act_days_cat"),
    ]
    return _churn_rates(subscribers.join(bins, USER_WINDOW_KEYS, "left"), segment_keys)


def churn_by_section(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the churn rate of each section's readers with that of its non-readers and of all subscribers."""
    plan = RunPlan.open(spark, data_dir, run_date)
    subscribers = filter_recent_outcomes(plan.stored("outcome_status"))
    readers = distinct_keys_per_window(
        plan.placed_hits.where("content_id IS NOT NULL"), ["userid", "final_section"]
    )
    sections = _churn_rates(
        readers.join(subscribers, _SUBSCRIBER_KEYS),
        ["product_usage_duration", "final_section"],
    )
    # Small enough to broadcast: one row for each of the four windows.
    totals = subscribers.groupBy("product_usage_duration").agg(
        F.count("*").alias("all_subscribers"),
        F.sum("outcome_churn").alias("all_churners"),
    )
    return sections.join(F.broadcast(totals), "product_usage_duration").selectExpr(
        "product_usage_duration",
        "final_section",
        "subscribers AS readers",
        "churners",
        "churn_rate",
        "try_divide(all_churners - churners, all_subscribers - subscribers) AS other_churn_rate",
        "try_divide(churn_rate, all_churners / all_subscribers) AS lift",
    )


def device_mix_churn(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute churn rates and mean active days by pack type and combination of device types used."""
    plan = RunPlan.open(spark, data_dir, run_date)
    used_devices_sql = ", ".join(
        f"if(bool_or(device = '{name}'), '{name}', NULL)" for name in sorted(DEVICES)
    )
    device_mixes = plan.window_usage.groupBy(*_SUBSCRIBER_KEYS).agg(
        F.expr(f"concat_ws('+', {used_devices_sql}) AS device_mix"),
        F.expr(f"max(if(product = '{ALL}', active_days, NULL)) AS active_days"),
    )
    subscribers = filter_recent_outcomes(plan.outcome_status).join(
        device_mixes, _SUBSCRIBER_KEYS, "left"
    )
    return _churn_rates(
        subscribers.fillna({"device_mix": NO_USAGE, "active_days": 0}),
        ["product_usage_duration", "mpc_type_current", "device_mix"],
        F.avg("active_days").alias("mean_active_days"),
    )


def dash_subtotals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute exact subscriber and churner counts for every subtotal of pack type, device and product.

    A subscriber may use several products, so the counts are non-additive and the dashboard cannot sum them.
    They depend only on each subscriber's devices and products, so no metrics or thresholds are computed.
    """
    plan = RunPlan.open(spark, data_dir, run_date)
    usage_keys = distinct_keys_per_window(
        plan.audience, ["userid", "device", "product"]
    )
    usage = (
        filter_recent_outcomes(plan.outcome_status)
        .select(*_SUBSCRIBER_KEYS, "mpc_type_current", "outcome_churn")
        .join(usage_keys, _SUBSCRIBER_KEYS, "left")
        .fillna(NO_USAGE, ["device", "product"])
    )
    segment_members = with_total_rows(
        with_total_rows(usage, "device"), "product"
    ).distinct()
    # A subscriber has one pack type per window, so the pack type subtotal needs no deduplication.
    segment_keys = ["product_usage_duration", "mpc_type_current", "device", "product"]
    return _churn_rates(
        with_total_rows(segment_members, "mpc_type_current"), segment_keys
    )


def pre_churn_trajectory(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare churned and retained users' weekly usage for twelve weeks before the outcome, zero-filling gaps."""
    plan = OverallRunPlan.open(spark, data_dir, run_date)
    offsets_sql = (
        f"explode(sequence({LATEST_WEEK_OFFSET}L, {TWELVE_WEEKS.oldest_offset}L, 7L))"
    )
    group_keys = ["outcome_churn", "roll_cont_weeks"]
    measure_values = (
        plan.subscribers(ONE_WEEK)
        .selectExpr("userid", "outcome_churn", f"{offsets_sql} AS roll_cont_weeks")
        .join(
            plan.usage_master.withColumn("is_reader", F.lit(1)),
            ["userid", "roll_cont_weeks"],
            "left",
        )
        .unpivot(
            group_keys,
            ["is_reader", "active_days", "views", "dwell_mins"],
            "measure",
            "value",
        )
        .fillna(0, "value")
    )
    return (
        exact_percentiles(
            measure_values, [*group_keys, "measure"], "value", {"median": 50}
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(size) AS subscribers"),
            F.expr(
                "bigint(max(total) FILTER (WHERE measure = 'is_reader')) AS readers"
            ),
            F.expr(
                "max(total / size) FILTER (WHERE measure = 'active_days') AS mean_active_days"
            ),
            F.expr("max(median) FILTER (WHERE measure = 'views') AS median_views"),
            F.expr(
                "max(median) FILTER (WHERE measure = 'dwell_mins') AS median_dwell_mins"
            ),
        )
    )


def dormant_subscribers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return paying digital subscribers with no activity in four weeks, with their last active date and product."""
    plan = RunPlan.open(spark, data_dir, run_date)
    window_start = FOUR_WEEKS.days.first_day(run_date)
    # The minimum age selects the latest hit, with ties broken by ascending product name.
    hit_age_sql = (
        f"DATE '{run_date}' - activity_date, TIMESTAMP_NTZ '{run_date}' - hit_time"
    )
    latest_hits = (
        listed_hits(plan.inputs.activity, plan.inputs.product_rules)
        .where(F.col("activity_date") <= FOUR_WEEKS.days.last_day(run_date))
        .groupBy("userid")
        .agg(
            F.expr("max(activity_date) AS last_active"),
            F.expr(
                f"min(struct({hit_age_sql}, product_name)).product_name AS product_name"
            ),
        )
    )
    return (
        plan.subscribers(FOUR_WEEKS)
        .where(
            (F.col("outcome_churn") == 0)
            & F.col("mpc_type_current").isin(*DIGITAL_PACK_TYPES)
        )
        .join(latest_hits, "userid", "left")
        .where(F.isnull("last_active") | (F.col("last_active") < window_start))
        .select(
            "userid",
            "mpc_current",
            "mpc_type_current",
            "tenure_days",
            "last_active",
            days_between("last_active", "period_current").alias("days_idle"),
            F.col("product_name").alias("last_product"),
        )
    )


def engagement_decline_watchlist(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return paying subscribers whose weekly active days have at least halved, ranked by days lost.

    The last four weeks are compared with the eight before them.
    """
    plan = OverallRunPlan.open(spark, data_dir, run_date)
    is_recent = f"roll_cont_weeks <= {FOUR_WEEKS.oldest_offset}"
    declining_users = (
        plan.usage_master.groupBy("userid")
        .agg(
            F.expr(f"sum(if({is_recent}, active_days, 0)) AS recent_days"),
            F.expr(f"sum(if({is_recent}, 0, active_days)) AS earlier_days"),
        )
        .where(
            f"earlier_days >= greatest({WATCHLIST_MIN_EARLIER_DAYS}, 4 * recent_days)"
        )
    )
    watchlist = (
        plan.subscribers(ONE_WEEK)
        .where("outcome_churn = 0")
        .select("userid", "mpc_current")
        .join(declining_users, "userid")
        .withColumn("decline", F.expr("1 - 2 * recent_days / earlier_days"))
    )
    days_lost = F.expr("earlier_days - 2 * recent_days")
    return with_global_row_number(
        watchlist, [days_lost.desc(), F.asc("userid")], "priority"
    )


def _churn_rates(
    subscribers: DataFrame, segment_keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the size and churn rate of each segment. Expects one row per segment and subscriber."""
    return subscribers.groupBy(*segment_keys).agg(
        F.expr("count(*) AS subscribers"),
        F.expr("sum(outcome_churn) AS churners"),
        F.expr("sum(outcome_churn) / count(*) AS churn_rate"),
        *extra_aggs,
    )
