"""Assignment of rows to runs and to usage windows."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import (
    LATEST_WEEK_OFFSET,
    USAGE_DAYS,
    WINDOWS,
    DayRange,
    UsageWindow,
)
from readerpulse.functions.calendar import sunday_of, is_in_day_range

# Key columns that identify a reader or subscriber within one window of one run.
USER_WINDOW_KEYS = ["userid", "period_current", "product_usage_duration"]

# Runs are split into groups of this size, so that any subset of a group can be encoded as a bitmask.
RUNS_PER_GROUP = 32


def expand_to_runs(
    df: DataFrame, date_col: str, days: DayRange, run_dates: Sequence[date]
) -> DataFrame:
    """Emit each row once per run whose day range contains ``date_col``, with the run date as ``period_current``.

    All downstream steps group by ``period_current``, so one scan can serve any number of runs.
    """
    runs = sorted(set(run_dates))
    if len(runs) == 1:
        return df.where(is_in_day_range(date_col, days, runs[0])).withColumn(
            "period_current", F.lit(runs[0])
        )
    return (
        df.where(
            F.col(date_col).between(days.first_day(runs[0]), days.last_day(runs[-1]))
        )
        .withColumn("period_current", F.explode(F.lit(runs)))
        .where(F.datediff("period_current", date_col).between(days.newest, days.oldest))
    )


def expand_to_spans(hits: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Emit each hit once per ``span`` that contains it. A span is the part of one week covered by a run.

    Monday runs cover whole weeks, so any number of them share spans without duplicating hits. A midweek run adds a
    span at each end of its range. Aggregate by span, then pass the results to :func:`expand_spans_to_runs`.
    """
    day_spans = [
        (day, span)
        for span, (span_days, _) in enumerate(_compute_spans(run_dates))
        for day in span_days
    ]
    hits_in_range = hits.where(
        F.col("activity_date").between(min(day_spans)[0], max(day_spans)[0])
    )
    return hits_in_range.join(
        _build_span_table(hits, "activity_date", day_spans), "activity_date"
    )


def expand_spans_to_runs(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Emit each row once per run that uses its ``span``, with the run date as ``period_current``."""
    run_spans = [
        (run, span)
        for span, (_, runs) in enumerate(_compute_spans(run_dates))
        for run in runs
    ]
    return df.join(_build_span_table(df, "period_current", run_spans), "span").drop(
        "span"
    )


def with_run_masks(hits: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Emit each hit once per ``run_group`` that covers its date, with a ``runs`` bitmask of the matching runs."""
    masks: Counter[tuple[date, int]] = Counter()
    for run, group, bit in _assign_run_bits(run_dates):
        for days_back in range(USAGE_DAYS.newest, USAGE_DAYS.oldest + 1):
            masks[run - timedelta(days=days_back), group] += 1 << bit
    days, groups = zip(*masks)
    mask_lookup = _build_calendar_table(
        hits, activity_date=days, run_group=groups, runs=list(masks.values())
    )
    return hits.where(F.col("activity_date").between(min(days), max(days))).join(
        mask_lookup, "activity_date"
    )


def build_run_bit_lookup(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build a lookup from ``period_current`` to its ``run_group`` and ``run_bit``, for joining with ``df``."""
    runs, groups, bits = zip(*_assign_run_bits(run_dates))
    return _build_calendar_table(
        df, period_current=runs, run_group=groups, run_bit=bits
    )


def expand_to_windows(weekly_df: DataFrame) -> DataFrame:
    """Emit each row once per window that contains its ``roll_cont_weeks``, labelled in ``product_usage_duration``."""
    labels = [f"'{window.label}'" for window in WINDOWS]
    when_clauses = " ".join(
        f"WHEN roll_cont_weeks BETWEEN {LATEST_WEEK_OFFSET} AND {window.oldest_offset} "
        f"THEN array({', '.join(labels[index:])})"
        for index, window in enumerate(WINDOWS)
    )
    return weekly_df.selectExpr(
        "*", f"explode(CASE {when_clauses} END) AS product_usage_duration"
    )


def distinct_keys_per_window(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` per window. Windows are nested, so a key's latest week determines membership."""
    eligible_hits = hits.where(f"roll_cont_weeks >= {LATEST_WEEK_OFFSET}")
    latest_weeks = eligible_hits.groupBy(*keys).agg(
        F.expr("min(roll_cont_weeks) AS roll_cont_weeks")
    )
    return expand_to_windows(latest_weeks).drop("roll_cont_weeks")


def filter_to_window_weeks(
    hits: DataFrame, window: UsageWindow, run_dates: Sequence[date]
) -> DataFrame:
    """Filter hits to the weeks that ``window`` covers for these runs, using a date predicate to allow scan pruning."""
    first_monday = sunday_of(min(run_dates)) - timedelta(days=window.oldest_offset + 6)
    last_sunday = sunday_of(max(run_dates)) - timedelta(days=LATEST_WEEK_OFFSET)
    return hits.where(F.col("activity_date").between(first_monday, last_sunday))


def filter_to_window(df: DataFrame, window: UsageWindow) -> DataFrame:
    """Filter rows to the given usage window."""
    return df.where(F.col("product_usage_duration") == window.label)


def _compute_spans(
    run_dates: Sequence[date],
) -> list[tuple[tuple[date, ...], list[date]]]:
    runs_by_span: dict[tuple[date, ...], list[date]] = {}
    for run in sorted(set(run_dates)):
        days = (
            run - timedelta(days=days_back)
            for days_back in range(USAGE_DAYS.newest, USAGE_DAYS.oldest + 1)
        )
        for _, span_days in groupby(days, sunday_of):
            runs_by_span.setdefault(tuple(span_days), []).append(run)
    return list(runs_by_span.items())


def _assign_run_bits(run_dates: Sequence[date]) -> list[tuple[date, int, int]]:
    return [
        (run, *divmod(index, RUNS_PER_GROUP))
        for index, run in enumerate(sorted(set(run_dates)))
    ]


def _build_span_table(
    df: DataFrame, date_col: str, day_spans: list[tuple[date, int]]
) -> DataFrame:
    days, spans = zip(*day_spans)
    return _build_calendar_table(df, **{date_col: days, "span": spans})


def _build_calendar_table(df: DataFrame, **columns: Sequence) -> DataFrame:
    """Build a calendar lookup table. It has at most one row per day and run, so it is safe to broadcast."""
    return F.broadcast(df.sparkSession.createDataFrame(pa.table(columns)))
