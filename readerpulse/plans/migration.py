"""Migration jobs that reproduce the legacy weekly job's output and measure the impact of the fixes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE
from readerpulse.functions.sections import SECTION_COLUMNS
from readerpulse.operators.legacy import single_day_section_counts
from readerpulse.operators.periods import USER_WINDOW_KEYS
from readerpulse.operators.sections import section_counts, section_windows
from readerpulse.plans.run_plan import LegacyRunPlan, RunPlan
from readerpulse.storage.scratch import materialize


def engagement_rollup_legacy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reproduce the legacy engagement rollup, with no dwell time in 'All' rows and doubled one-week rows."""
    return LegacyRunPlan.open(spark, data_dir, run_date).engagement_rollup


def section_windows_legacy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reproduce the legacy section counts: one day per week, and Weekend and World only when News is present."""
    return LegacyRunPlan.open(spark, data_dir, run_date).section_windows


def section_rollup_legacy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reproduce the legacy section rollup, including the bugs in both tables it joins."""
    return LegacyRunPlan.open(spark, data_dir, run_date).section_rollup


def dash_metrics_legacy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reproduce the legacy dashboard table, with no overall dwell time and doubled one-week rows."""
    return LegacyRunPlan.open(spark, data_dir, run_date).dash_metrics


def legacy_parity_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the corrected and legacy article counts per window and section."""
    columns = SECTION_COLUMNS.values()
    section_hits = RunPlan.open(spark, data_dir, run_date).placed_hits
    reads = materialize(
        section_hits.drop("hits", "content_key", "forced_section").distinct(), "reads"
    )

    def roll_up_to_struct(alias: str, counts: DataFrame) -> DataFrame:
        return section_windows(counts).selectExpr(
            *USER_WINDOW_KEYS, f"struct({', '.join(columns)}) AS {alias}"
        )

    stack_args = ", ".join(
        f"'{column}', coalesce(new.{column}, 0), coalesce(old.{column}, 0)"
        for column in columns
    )
    return (
        roll_up_to_struct("new", section_counts(reads))
        .join(
            roll_up_to_struct("old", single_day_section_counts(reads)),
            USER_WINDOW_KEYS,
            "full",
        )
        .selectExpr(
            "product_usage_duration",
            f"stack({len(columns)}, {stack_args}) AS (column_name, new_count, old_count)",
        )
        .groupBy("product_usage_duration", "column_name")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("count_if(new_count != old_count) AS users_differing"),
            F.expr("sum(new_count) AS new_total"),
            F.expr("sum(old_count) AS legacy_total"),
            F.expr("max(abs(new_count - old_count)) AS max_difference"),
        )
    )
