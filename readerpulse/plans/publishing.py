"""Publish weekly run tables by overwriting them, upserting into a history table, or extracting from one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from readerpulse.plans.run_plan import RunPlan
from readerpulse.plans.tables import EXTRACTS, HISTORIES
from readerpulse.storage.concurrency import run_concurrently
from readerpulse.storage.warehouse import Warehouse


def publish(plan: RunPlan, warehouse: Warehouse, table: str) -> DataFrame:
    """Write one table and return the stored rows for the plan's run dates. Downstream tables read that copy."""
    if table in EXTRACTS:
        return warehouse.replace(
            table, warehouse.read_runs(EXTRACTS[table], plan.run_dates)
        )
    if table in HISTORIES:
        stored = warehouse.replace_runs(
            table, plan.table(table), plan.run_dates, HISTORIES[table]
        )
    else:
        stored = warehouse.replace(table, plan.table(table))
    plan.use(table, stored)
    return stored


def publish_concurrently(
    plan: RunPlan,
    warehouse: Warehouse,
    tables: Sequence[str],
    on_success: Callable[[str], None] | None = None,
) -> None:
    """Publish independent tables as concurrent Spark jobs. Any failure is raised after all jobs finish.

    ``on_success`` is called with the name of each successfully written table, even if other writes fail.
    """

    def publish_table(table: str) -> None:
        publish(plan, warehouse, table)
        if on_success:
            on_success(table)

    run_concurrently(warehouse.spark, publish_table, tables)


def read_published(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a published table in full, including every run for history tables."""
    return warehouse.read_runs(table) if table in HISTORIES else warehouse.read(table)
