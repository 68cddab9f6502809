"""Jobs for the history tables: current extracts, CSV exports, backfills, restatements and repairs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerpulse.config import DEFAULT_RUN_DATE, WEEK
from readerpulse.operators.rollups import (
    ROLLUP_SECTION_COLUMNS,
    find_history_mismatches,
    diff_rollups,
)
from readerpulse.plans.publishing import publish, publish_concurrently
from readerpulse.plans.run_plan import LegacyRunPlan, OverallRunPlan, RunPlan
from readerpulse.plans.tables import EXTRACTS
from readerpulse.plans.weekly_run import export_extract
from readerpulse.settings import load_settings
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.csv_files import read_csv
from readerpulse.storage.scratch import materialize, scratch_folder
from readerpulse.storage.warehouse import IncompleteTableError, Warehouse
from readerpulse.tuning import scale_parallelism

# The five weekly runs up to the default run date, and a month-start run on a Thursday.
DEFAULT_BACKFILL_DATES = (
    date(2024, 1, 8),
    date(2024, 1, 15),
    date(2024, 1, 22),
    date(2024, 1, 29),
    date(2024, 2, 1),
    date(2024, 2, 5),
)


def engagement_current(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a run to the engagement history, and overwrite the engagement extract with that run's stored rows.

    If the previous week is missing from the history, it is backfilled first.
    """
    warehouse = Warehouse(spark, output_dir)
    if run_date - WEEK not in warehouse.run_dates("engagement_rollup"):
        _refresh_extract(
            RunPlan(Inputs(spark, data_dir), run_date - WEEK),
            warehouse,
            "engagement_current",
        )
    return _refresh_extract(
        RunPlan(Inputs(spark, data_dir), run_date), warehouse, "engagement_current"
    )


def section_current(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a run to the section history, and overwrite the section extract with that run's stored rows."""
    plan = OverallRunPlan(Inputs(spark, data_dir), run_date)
    return _refresh_extract(plan, Warehouse(spark, output_dir), "section_current")


def extract_csv_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    environment: str = "dev",
    root: str | None = None,
) -> DataFrame:
    """Export a run's engagement extract as CSV files, and read them back as a downstream system would."""
    settings = load_settings(environment, root or scratch_folder(spark, "export"))
    warehouse = Warehouse(spark, settings.output_dir)
    extract = _refresh_extract(
        RunPlan(Inputs(spark, data_dir), run_date), warehouse, "engagement_current"
    )
    folder = export_extract(
        warehouse, "engagement_current", settings.export_dir, run_date
    )
    return read_csv(spark, [folder], extract.schema)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_BACKFILL_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the section history for several run dates at once, and return the key metrics of the new rows.

    Source scans are shared across dates, but each date uses its own ranges, thresholds and lookup.
    Use :func:`rebuild_runs` to backfill the engagement history as well.
    """
    plan = OverallRunPlan(Inputs(spark, data_dir), *run_dates)
    plan.inputs.check()
    with scale_parallelism(plan.inputs):
        published = publish(plan, Warehouse(spark, output_dir), "section_rollup")
    return published.selectExpr(
        "period_current",
        "userid",
        "product_usage_duration",
        "recency",
        "act_days_value",
        "act_days_cat",
        "events_value",
        "dwell_time_value",
        "tenure_days",
        "outcome_churn",
        f"{' + '.join(ROLLUP_SECTION_COLUMNS)} AS total_articles",
    )


def rebuild_runs(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Sequence[date],
    legacy_faults: bool = False,
) -> None:
    """Rebuild the given run dates in both history tables, and refresh any extract that holds one of them."""
    _publish_histories(
        _build_validated_plan(inputs, run_dates, legacy_faults),
        warehouse,
        list(EXTRACTS.values()),
    )


def sync_histories(
    inputs: Inputs,
    warehouse: Warehouse,
    current_run_date: date,
    legacy_faults: bool = False,
) -> DataFrame:
    """Rebuild the run dates where the two history tables differ, and refresh both extracts to ``current_run_date``.

    Returns the ``mismatches`` count per stored date from before the repair. Dates without any are not rewritten.
    """
    history_dfs = [
        warehouse.read_runs(history) if warehouse.run_dates(history) else None
        for history in EXTRACTS.values()
    ]
    if history_dfs == [None, None]:
        raise IncompleteTableError(f"No run has been written to {warehouse.root}")
    mismatches = materialize(find_history_mismatches(*history_dfs), "mismatches")
    if run_dates := [
        row.period_current for row in mismatches.where("mismatches > 0").collect()
    ]:
        plan = _build_validated_plan(inputs, run_dates, legacy_faults)
        with scale_parallelism(inputs):
            for history in EXTRACTS.values():
                publish(plan, warehouse, history)
    publish_concurrently(RunPlan(inputs, current_run_date), warehouse, list(EXTRACTS))
    return mismatches


def restate_run(inputs: Inputs, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Rebuild one run of the engagement history from the current inputs, and return the changed rows.

    The section history and the extracts are also updated if they contain that run.
    """
    plan = RunPlan(inputs.for_runs([run_date]), run_date)
    plan.inputs.check()
    published = warehouse.read_runs("engagement_rollup", [run_date])
    # Materialize the diff before overwriting the rows it reads.
    changes = materialize(
        diff_rollups(published, plan.stored("engagement_rollup")), "restatement"
    )
    section_tables = (
        ["section_rollup"] if run_date in warehouse.run_dates("section_rollup") else []
    )
    _publish_histories(plan, warehouse, ["engagement_rollup", *section_tables])
    return changes


def history_restatement(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate a week to include late-arriving hits, and return the changed subscriber rows.

    If the week is missing from the history, it is first published from the hits loaded as of its run date.
    """
    warehouse = Warehouse(spark, output_dir)
    if run_date not in warehouse.run_dates("engagement_rollup"):
        initial_plan = RunPlan(Inputs(spark, data_dir, loaded_by=run_date), run_date)
        initial_plan.inputs.check()
        publish(initial_plan, warehouse, "engagement_rollup")
    return restate_run(Inputs(spark, data_dir), warehouse, run_date)


def _build_validated_plan(
    inputs: Inputs, run_dates: Sequence[date], legacy_faults: bool
) -> RunPlan:
    plan = (LegacyRunPlan if legacy_faults else RunPlan)(
        inputs.for_runs(run_dates), *run_dates
    )
    plan.inputs.check()
    return plan


def _publish_histories(
    plan: RunPlan, warehouse: Warehouse, histories: Sequence[str]
) -> None:
    with scale_parallelism(plan.inputs):
        for history in histories:
            publish(plan, warehouse, history)
    for extract in (
        name
        for name in EXTRACTS
        if EXTRACTS[name] in histories and warehouse.holds(name)
    ):
        run_date_row = (
            warehouse.read(extract).selectExpr("date(period_current)").first()
        )
        if run_date_row and run_date_row[0] in plan.run_dates:
            publish(RunPlan(plan.inputs, run_date_row[0]), warehouse, extract)


def _refresh_extract(plan: RunPlan, warehouse: Warehouse, extract: str) -> DataFrame:
    plan.inputs.check()
    publish(plan, warehouse, EXTRACTS[extract])
    return publish(plan, warehouse, extract)
