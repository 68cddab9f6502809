"""Erasure of customer data from all tables published by the weekly run."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.operators.joins import broadcast_if_small
from readerpulse.plans.journal import ATTEMPT_MARKER
from readerpulse.plans.tables import HISTORIES, PUBLISHED_TABLES
from readerpulse.storage.concurrency import run_concurrently
from readerpulse.storage.scratch import materialize, materialized
from readerpulse.storage.warehouse import IncompleteTableError, Warehouse

_PERSONAL_TABLES = tuple(
    table for table in PUBLISHED_TABLES if table != "content_sections"
)


def erase_readers(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Delete rows whose ``userid`` is in ``user_ids``, and return removed and remaining counts per table and run date.

    Other rows are unchanged, and only affected tables and partitions are rewritten. Each is swapped in as a whole,
    so an interrupted erasure is safe to rerun. CSV exports and sources are not modified.
    Raises at the end if a killed job left partially written files, since those may contain the same customers.
    """
    partitions = _list_stored_partitions(warehouse)
    if not partitions:
        raise IncompleteTableError(f"Nothing has been published to {warehouse.root}")
    with materialized(
        user_ids.select("userid").dropna().distinct(), "erased"
    ) as stored_ids:
        ids_to_erase = broadcast_if_small(stored_ids)
        matched = _read_user_ids(warehouse, partitions).join(
            ids_to_erase, "userid", "left_semi"
        )
        removed = materialize(_count_rows_and_users(matched, "removed"), "removed")
        affected_partitions = {tuple(row[:2]) for row in removed.collect()}

        def erase_from_table(table: str) -> None:
            for name, run_date in partitions:
                if name == table and (
                    run_date is None or (table, run_date) in affected_partitions
                ):
                    _rewrite_without_users(warehouse, table, run_date, ids_to_erase)

        run_concurrently(
            warehouse.spark,
            erase_from_table,
            sorted({table for table, _ in affected_partitions}),
        )

    if orphaned_folders := [
        folder
        for table in _PERSONAL_TABLES
        for folder in warehouse.abandoned_writes(table)
    ]:
        raise IncompleteTableError(
            f"The tables are erased, but these folders need to be removed too: {orphaned_folders}"
        )
    remaining = _count_rows_and_users(_read_user_ids(warehouse, partitions), "left")
    return materialize(
        removed.join(remaining, ["table_name", "period_current"], "full").fillna(0),
        "erasure",
    )


def _list_stored_partitions(warehouse: Warehouse) -> list[tuple[str, date | None]]:
    partitions = [
        (table, run_date)
        for table in _PERSONAL_TABLES
        for run_date in (warehouse.run_dates(table) if table in HISTORIES else [None])
    ]
    return [
        part
        for part in partitions
        if warehouse.files.exists(warehouse.rows_path(*part))
    ]


def _read_user_ids(
    warehouse: Warehouse, partitions: list[tuple[str, date | None]]
) -> DataFrame:
    def read_table_ids(table: str) -> DataFrame:
        df = warehouse.spark.read.parquet(
            *(warehouse.rows_path(*part) for part in partitions if part[0] == table)
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            "date(period_current) AS period_current",
            "userid",
        )

    return reduce(DataFrame.union, map(read_table_ids, dict(partitions)))


def _count_rows_and_users(users: DataFrame, suffix: str) -> DataFrame:
    return users.groupBy("table_name", "period_current").agg(
        F.count("userid").alias(f"rows_{suffix}"),
        F.count_distinct("userid").alias(f"users_{suffix}"),
    )


def _rewrite_without_users(
    warehouse: Warehouse, table: str, run_date: date | None, ids_to_erase: DataFrame
) -> None:
    """Rewrite a table or partition without the given users.

    Attempt markers are preserved because the remaining rows still belong to the run that wrote them.
    """
    folder = warehouse.rows_path(table, run_date)
    markers = [
        name
        for name in warehouse.files.names(folder)
        if name.startswith(ATTEMPT_MARKER)
    ]
    df = warehouse.spark.read.parquet(folder)
    remaining = df.join(ids_to_erase, "userid", "left_anti").select(*df.columns)
    if run_date:
        warehouse.replace_runs(table, remaining, [run_date])
    else:
        warehouse.replace(table, remaining)
    for marker in markers:
        warehouse.files.write_text(f"{folder}/{marker}")
