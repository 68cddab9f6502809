"""Time-series operators: sessionization, as-of joins and gap filling.

Each sorts all rows of a key in a single task. Callers therefore pre-aggregate each key to a few rows per
time bucket, so that partition size is bounded by the time span rather than the number of hits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize_intervals(
    intervals: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: Column | int,
) -> DataFrame:
    """Add a 1-based ``run_number`` per key, incremented when a start is more than ``max_gap`` after all earlier ends.

    Intervals may overlap. ``max_gap`` is a number of days for dates, and an interval for timestamps.
    """
    window = Window.partitionBy(key_col).orderBy(start_col)
    session_cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn(
            "_opens_run", F.when(F.col(start_col) <= session_cutoff, 0).otherwise(1)
        )
        .withColumn("run_number", F.sum("_opens_run").over(window))
        .drop("_opens_run")
    )


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    max_age_days: int,
) -> DataFrame:
    """Add ``value_col`` from the latest state on or before each fact's date, or null if older than ``max_age_days``.

    ``states`` must have one row per key and date. Both sides are unioned and sorted per key to avoid a range join.
    """
    dated_states = states.select(
        key_col,
        date_col,
        F.struct(F.col(date_col).alias("since"), value_col).alias("_state"),
    )
    window = Window.partitionBy(key_col).orderBy(date_col)
    is_fresh = F.datediff(date_col, "_latest.since") <= max_age_days
    return (
        facts.unionByName(dated_states, allowMissingColumns=True)
        .withColumn("_latest", F.last("_state", ignorenulls=True).over(window))
        .where("_state IS NULL")
        .select(
            *facts.columns,
            F.when(is_fresh, F.col(f"_latest.{value_col}")).alias(value_col),
        )
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    count_cols: Sequence[str],
    first: Column | None = None,
    last: Column | None = None,
    step_days: int = 1,
) -> DataFrame:
    """Add a row with zero ``count_cols`` for each missing date in a series, optionally from ``first`` to ``last``."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    row_date = F.col(date_col)
    date_ranges = series.withColumns(
        {
            "_from": F.when(
                F.lag(date_col).over(window).isNull(),
                row_date if first is None else first,
            ).otherwise(row_date),
            "_to": F.coalesce(
                F.lead(date_col).over(window) - step_days,
                row_date if last is None else last,
            ),
        }
    )
    dates_expr = f"explode(sequence(_from, _to, INTERVAL {step_days} DAYS)) AS _day"
    return date_ranges.selectExpr("*", dates_expr).selectExpr(
        f"_day AS {date_col}",
        *keys,
        *(f"if(_day = {date_col}, {column}, 0) AS {column}" for column in count_cols),
    )
