"""The end-to-end weekly job, from raw hits, account snapshots and article lists to the published tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import chain, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, WEEK
from readerpulse.plans.journal import COMPLETE, FAILED, RunJournal
from readerpulse.plans.publishing import publish_concurrently, read_published
from readerpulse.plans.run_plan import LegacyRunPlan, RunPlan
from readerpulse.plans.tables import (
    DASHBOARD_VIEWS,
    EXTRACTS,
    PUBLISHED_TABLES,
    PUBLISH_STEPS,
)
from readerpulse.settings import Settings, load_settings
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.csv_files import write_csv
from readerpulse.storage.scratch import scratch_folder
from readerpulse.storage.warehouse import IncompleteTableError, Warehouse
from readerpulse.tuning import tune_for_high_cardinality

logger = logging.getLogger(__name__)

StepHook = Callable[[Sequence[str]], None]


class RunInterrupted(RuntimeError):
    """Raised by an ``after_step`` hook to stop a run between two steps."""


def run_week(
    spark: SparkSession,
    data_dir: str | None,
    settings: Settings,
    run_date: date,
    after_step: StepHook | None = None,
) -> Warehouse:
    """Run :func:`publish_week` with the locations in ``settings``. Other sources are read from ``data_dir``."""
    inputs = Inputs(spark, data_dir, sources=settings.sources)
    return publish_week(
        inputs, Warehouse(spark, settings.output_dir), settings, run_date, after_step
    )


def publish_week(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    run_date: date,
    after_step: StepHook | None = None,
) -> Warehouse:
    """Validate the source schemas, then publish every table for one run date, stopping at the first failure.

    Rerunning a failed date resumes with the unfinished tables, unless the sources or rules have changed.
    Rerunning a completed date rebuilds it and overwrites that date in the history tables. ``after_step``
    is called with each step's table names once the step completes.
    """
    plan = (LegacyRunPlan if settings.legacy_faults else RunPlan)(
        inputs.for_runs([run_date]), run_date
    )
    steps = (
        (*PUBLISH_STEPS, DASHBOARD_VIEWS) if settings.dashboard_views else PUBLISH_STEPS
    )
    journal = RunJournal(warehouse, run_date)
    journal.begin(plan.setup)
    try:
        plan.inputs.check()
        completed_steps = list(
            takewhile(lambda tables: all(map(journal.has_published, tables)), steps)
        )
        # Tables within a step are independent, so those that succeeded in a failed step can be reused.
        reusable_tables = list(
            filter(
                journal.has_published,
                chain.from_iterable(steps[: len(completed_steps) + 1]),
            )
        )
        for table in reusable_tables:
            logger.info("Run %s already published %s", run_date, table)
            plan.reuse(warehouse, table)
        for tables in steps[len(completed_steps) :]:
            pending_tables = [table for table in tables if table not in reusable_tables]
            with tune_for_high_cardinality(inputs.spark):
                publish_concurrently(
                    plan, warehouse, pending_tables, journal.note_published
                )
            logger.info("Run %s published %s", run_date, ", ".join(tables))
            if after_step:
                after_step(tables)
        if settings.export_extracts:
            for extract in EXTRACTS:
                export_extract(warehouse, extract, settings.export_dir, run_date)
    except Exception:
        logger.error("Run %s failed; start it again to continue", run_date)
        journal.report(FAILED)
        raise
    journal.report(COMPLETE)
    return warehouse


def refresh_dashboard(warehouse: Warehouse, run_date: date) -> None:
    """Upsert a completed run into the four dashboard views' histories, using only its stored ``dash_metrics``."""
    if not RunJournal(warehouse, run_date).vouches_for("dash_metrics"):
        raise IncompleteTableError(
            f"The stored dash_metrics is not that of a finished run of {run_date}"
        )
    plan = RunPlan(Inputs(warehouse.spark, data_dir=None), run_date)
    plan.reuse(warehouse, "dash_metrics")
    publish_concurrently(plan, warehouse, DASHBOARD_VIEWS)


def export_extract(
    warehouse: Warehouse, extract: str, export_dir: str, run_date: date
) -> str:
    """Write a published extract as CSV files for downstream systems, and return the output path."""
    output_path = f"{export_dir.replace('{run_date}', str(run_date))}/{extract}"
    write_csv(warehouse.read(extract), output_path, mode="overwrite")
    return output_path


def engagement_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    environment: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Run the full weekly job in the given environment, and return row and user counts per published table."""
    settings = load_settings(environment, root or scratch_folder(spark, "run"))
    return published_counts(run_week(spark, data_dir, settings, run_date))


def published_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct users in each table published by the weekly run."""

    def read_user_ids(table: str) -> DataFrame:
        df = read_published(warehouse, table)
        userid_expr = "userid" if "userid" in df.columns else "string(NULL)"
        return df.selectExpr(f"'{table}' AS table_name", f"{userid_expr} AS userid")

    counts = (
        reduce(DataFrame.unionByName, map(read_user_ids, PUBLISHED_TABLES))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("userid").alias("user_count"),
        )
    )
    tables = warehouse.spark.range(1).select(
        F.explode(F.lit(list(PUBLISHED_TABLES))).alias("table_name")
    )
    return tables.join(counts, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "if(table_name = 'content_sections', NULL, coalesce(user_count, 0)) AS user_count",
    )


def run_resume(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Test failure recovery: interrupt a run between its two history writes, resume it, and return output counts.

    Runs in scratch storage, after first completing the previous week's run there.
    """
    settings = load_settings("dev", scratch_folder(spark, "drill"))

    def stop_after_engagement_history(tables: Sequence[str]) -> None:
        if "engagement_rollup" in tables:
            raise RunInterrupted("Stopped between the two history writes")

    run_week(spark, data_dir, settings, run_date - WEEK)
    try:
        run_week(
            spark,
            data_dir,
            settings,
            run_date,
            after_step=stop_after_engagement_history,
        )
    except RunInterrupted as exc:
        logger.warning("%s; restarting the run", exc)
    warehouse = run_week(spark, data_dir, settings, run_date)
    return labelled_counts(warehouse, [*EXTRACTS.values(), *EXTRACTS, "dash_metrics"])


def labelled_counts(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Count rows, users and churners per run and window in the given tables, which must have a churn label."""

    def read_churn_labels(table: str) -> DataFrame:
        return read_published(warehouse, table).selectExpr(
            f"'{table}' AS table_name",
            "date(period_current) AS period_current",
            "product_usage_duration",
            "userid",
            "outcome_churn",
        )

    group_cols = ["table_name", "period_current", "product_usage_duration"]
    return (
        reduce(DataFrame.unionByName, map(read_churn_labels, tables))
        .groupBy(*group_cols, "userid")
        .agg(F.count("*").alias("rows"), F.max("outcome_churn").alias("churned"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("user_count"),
            F.sum("churned").alias("churners"),
        )
    )
