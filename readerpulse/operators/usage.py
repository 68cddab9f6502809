"""Per-reader usage, aggregated by week and then by window.

Weekly usage is built from associative, commutative aggregates, so partial results can be merged across
tasks, runs and streaming batches. A week's active days are stored as a seven-bit mask, which leaves
sessions as the only distinct count. Spark shuffles that count by session, which avoids skew from shared
logins, and prunes it from plans that do not use it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from readerpulse.config import ALL, WINDOWS
from readerpulse.functions.calendar import days_between, week_offset
from readerpulse.functions.devices import device, device_type
from readerpulse.functions.hits import IS_SEARCH_VIEW, IS_VIEW, VALID_DWELL_SECS
from readerpulse.functions.numbers import rounded_share
from readerpulse.operators.periods import (
    USER_WINDOW_KEYS,
    expand_to_windows,
    expand_spans_to_runs,
)

USER_WEEK_KEYS = ["userid", "period_active"]

# Maps each action count to the hit flag it sums.
ACTIONS = {
    "comments": "is_comment",
    "shares": "is_share",
    "favourite_adds": "is_save_add",
    "favourite_removes": "is_save_remove",
    "video_starts": "is_video_play",
    "video_completes": "is_video_complete",
}

# Bit 0 is Sunday, bit 1 Saturday, and so on back to Monday.
_DAY_BIT = "shiftleft(1, datediff(period_active, activity_date))"
_WEEKEND_MASK = 0b0000011
_WEEKDAY_MASK = 0b1111100

# Aggregate expression that counts the distinct activity dates within one week.
ACTIVE_DAYS_IN_WEEK = f"bigint(bit_count(bit_or({_DAY_BIT})))"

# Maps each measure to its per-hit expression and aggregate function.
_MEASURES = {
    "last_active": ("activity_date", "max"),
    "day_mask": (_DAY_BIT, "bit_or"),
    "events": ("1", "sum"),
    "views": (f"if({IS_VIEW}, 1, 0)", "sum"),
    "views_from_search": (f"if({IS_SEARCH_VIEW}, 1, 0)", "sum"),
    **{action: (flag, "sum") for action, flag in ACTIONS.items()},
    # Sum whole seconds and nanoseconds separately, since sums of fractional seconds are order-dependent.
    "whole_secs": (f"rint({VALID_DWELL_SECS})", "sum"),
    "nanos": (
        f"bigint(rint(({VALID_DWELL_SECS} - rint({VALID_DWELL_SECS})) * 1e9))",
        "sum",
    ),
}

_VOLUME_COLUMNS = [
    "events",
    "sessions",
    "views",
    "views_from_search",
    *ACTIONS,
    "dwell_mins",
]


def hit_measures(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the mergeable measures for each hit."""
    return hits.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, (expr, _) in _MEASURES.items())
    )


def combine_measures(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`hit_measures`, or partial results from this function, to one row per ``keys``."""
    return measures.groupBy(*keys).agg(*_measure_aggregates())


def with_weekly_counts(totals: DataFrame) -> DataFrame:
    """Add day counts and rounded dwell minutes to a week's aggregated measures."""
    return totals.selectExpr(
        "*",
        "bigint(bit_count(day_mask)) AS active_days",
        f"bigint(bit_count(day_mask & {_WEEKEND_MASK})) AS weekend",
        f"bigint(bit_count(day_mask & {_WEEKDAY_MASK})) AS weekdays",
        "round((whole_secs + nanos / 1e9) / 60) AS dwell_mins",
    )


def aggregate_weekly_totals(
    measures: DataFrame, keys: Sequence[str], by_product: bool = True
) -> DataFrame:
    """Aggregate ``measures``, which must include ``session_id``, by the reader-week ``keys``.

    Each group yields a row with product 'All' and, with ``by_product``, one row per exact product name.
    """
    if not by_product:
        return _totals(measures.groupBy(*keys)).withColumn("product", F.lit(ALL))
    grouped = measures.groupingSets([[*keys, "product"], list(keys)], *keys, "product")
    return _totals(grouped).fillna(ALL, "product")


def usage_master(audience: DataFrame, by_product: bool = True) -> DataFrame:
    """Aggregate each reader's usage per run and week, across all products and, with ``by_product``, per product."""
    return _select_master_columns(
        _aggregate_reader_weeks(audience, "period_current", by_product)
    )


def usage_master_for_runs(
    span_hits: DataFrame, run_dates: Sequence[date], by_product: bool = True
) -> DataFrame:
    """Compute :func:`usage_master` for several runs, aggregating each week once and expanding its totals per run."""
    return _select_master_columns(
        expand_spans_to_runs(
            _aggregate_reader_weeks(span_hits, "span", by_product), run_dates
        )
    )


def _aggregate_reader_weeks(
    hits: DataFrame, period_col: str, by_product: bool
) -> DataFrame:
    keys = [*USER_WEEK_KEYS, period_col]
    return aggregate_weekly_totals(
        hit_measures(hits, [*keys, "product", "session_id"]), keys, by_product
    )


def _select_master_columns(totals: DataFrame) -> DataFrame:
    return with_device_columns(totals).select(
        "userid",
        "period_current",
        "period_active",
        week_offset("period_current", "period_active").alias("roll_cont_weeks"),
        "device",
        "device_type",
        "product",
        days_between("last_active", "period_current").alias("recency"),
        "active_days",
        "weekend",
        "weekdays",
        *_VOLUME_COLUMNS,
    )


def window_usage(weekly_usage: DataFrame) -> DataFrame:
    """Roll :func:`usage_master` up to trailing windows of 1, 2, 4 and 12 weeks.

    The input has at most one row per reader, week and product regardless of hit volume, so it is
    repartitioned by reader before being expanded to windows.
    """
    totals = (
        expand_to_windows(weekly_usage.repartition("userid"))
        .groupBy(*USER_WINDOW_KEYS, "product")
        .agg(
            F.expr("min(recency) AS recency"),
            F.expr("sum(weekdays) AS weekday"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ["active_days", "weekend", *_VOLUME_COLUMNS]
            ),
        )
    )
    return with_device_columns(totals).select(
        "userid",
        "period_current",
        "device",
        "device_type",
        "product",
        "recency",
        "active_days",
        "weekend",
        _percent_of(
            "weekend", {window.label: window.weekend_days for window in WINDOWS}
        ),
        "weekday",
        _percent_of("weekday", {window.label: window.weekdays for window in WINDOWS}),
        *_VOLUME_COLUMNS,
        "product_usage_duration",
    )


def count_active_days(hits: DataFrame) -> DataFrame:
    """Count each reader's ``active_days`` per week, across all products."""
    return hits.groupBy(*USER_WEEK_KEYS).agg(
        F.expr(f"{ACTIVE_DAYS_IN_WEEK} AS active_days")
    )


def with_device_columns(totals: DataFrame) -> DataFrame:
    """Add ``device`` and ``device_type``. Both are derived from ``product``, so they need not be shuffled."""
    is_total = F.col("product") == ALL
    return totals.withColumn("product_name", F.lower("product")).withColumns(
        {
            "device": F.when(is_total, ALL).otherwise(device("product_name")),
            "device_type": F.when(is_total, ALL).otherwise(device_type("product_name")),
        }
    )


def _measure_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _MEASURES.items()
    ]


def _totals(grouped: GroupedData) -> DataFrame:
    session_count = F.expr("count(DISTINCT session_id) AS sessions")
    return with_weekly_counts(grouped.agg(session_count, *_measure_aggregates()))


def _percent_of(days_col: str, days_in_window: dict[str, int]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {count}" for label, count in days_in_window.items()
    )
    percent = rounded_share(
        days_col, f"CASE product_usage_duration {when_clauses} END", scale=100
    )
    return percent.cast("double").alias(f"{days_col}_pct")
