from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.csv_files import read_csv, write_csv
from readerpulse.storage.files import HadoopFileSystem
from readerpulse.storage.scratch import materialize, shared_folder
from readerpulse.storage.warehouse import IncompleteTableError, Warehouse
from tests.compare import assert_same_rows, to_sorted_tuples

FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 8)
THIRD = date(2024, 1, 15)


def make_dated_df(spark, *rows):
    schema = pa.schema({"period_current": pa.date32(), "value": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_injected_failure(df):
    return df.repartition(1).withColumn(
        "value", F.raise_error("made to fail").cast("string")
    )


def test_replace_runs_overwrites_only_given_dates_including_empty_ones(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_runs(
        "h",
        make_dated_df(spark, (FIRST, "a"), (SECOND, "b"), (THIRD, "c")),
        [FIRST, SECOND, THIRD],
    )
    stored_df = warehouse.replace_runs(
        "h", make_dated_df(spark, (SECOND, "new")), [SECOND, THIRD, SECOND]
    )
    assert to_sorted_tuples(stored_df) == [(SECOND, "new")]
    assert to_sorted_tuples(warehouse.read_runs("h")) == [(FIRST, "a"), (SECOND, "new")]


def test_read_runs_returns_no_rows_for_missing_run_date(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_runs("h", make_dated_df(spark, (FIRST, "a")), [FIRST])
    assert_same_rows(warehouse.read_runs("h", [SECOND]), make_dated_df(spark))


def test_failed_rerun_preserves_published_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_runs("h", make_dated_df(spark, (FIRST, "a")), [FIRST])
    with pytest.raises(PySparkException):
        warehouse.replace_runs(
            "h", with_injected_failure(make_dated_df(spark, (FIRST, "b"))), [FIRST]
        )
    assert to_sorted_tuples(warehouse.read_runs("h")) == [(FIRST, "a")]


def test_table_is_replaced_only_on_successful_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", with_injected_failure(make_dated_df(spark, (FIRST, "never")))
        )
    with pytest.raises(IncompleteTableError):
        warehouse.read("t")

    warehouse.replace("t", make_dated_df(spark, (FIRST, "a")))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", with_injected_failure(make_dated_df(spark, (FIRST, "b")))
        )
    assert to_sorted_tuples(warehouse.read("t")) == [(FIRST, "a")]
    assert warehouse.abandoned_writes("t") == []

    warehouse.replace("t", make_dated_df(spark))
    assert_same_rows(warehouse.read("t"), make_dated_df(spark))


def test_batch_table_append_is_idempotent_across_restarts(spark, tmp_path):
    for batch_id, value in [(0, "a"), (0, "again"), (1, "b"), (0, "once more")]:
        BatchTable(spark, str(tmp_path), "period_current").append(
            batch_id, make_dated_df(spark, (FIRST, value))
        )
    table = BatchTable(spark, str(tmp_path), "period_current")
    assert to_sorted_tuples(table.read()) == [(FIRST, "a"), (FIRST, "b")]
    assert to_sorted_tuples(table.read(after_batch=0)) == [(FIRST, "b")]
    assert to_sorted_tuples(table.read([SECOND])) == []


def test_partition_is_compacted_after_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("readerpulse.storage.batch_table.MAX_FOLDERS_PER_SPLIT", 2)
    table = BatchTable(spark, str(tmp_path), "period_current")
    rows = [(SECOND, "a"), (FIRST, "b"), (FIRST, "c"), (FIRST, "d")]
    for batch_id, row in enumerate(rows):
        table.append(batch_id, make_dated_df(spark, row))
    assert to_sorted_tuples(table.read()) == sorted(rows)
    assert len(table.read([FIRST]).inputFiles()) == 1


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "period_current")
    table.append(
        0,
        make_dated_df(spark, (FIRST, "a"), (SECOND, "b"), (SECOND, "c"), (THIRD, "d")),
    )
    table.upsert(
        1,
        make_dated_df(spark, (SECOND, "new")),
        make_dated_df(spark, (SECOND, "b"), (THIRD, "d")),
        [SECOND, THIRD],
    )
    assert to_sorted_tuples(table.read()) == [
        (FIRST, "a"),
        (SECOND, "c"),
        (SECOND, "new"),
    ]
    assert table.splits(after_batch=0) == [SECOND]
    assert table.superseded_folders() == [
        f"{tmp_path}/batch=0/period_current={day}" for day in (SECOND, THIRD)
    ]


def test_failure_before_commit_preserves_previous_state(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError("made to fail")

    BatchTable(spark, str(tmp_path)).replace(0, make_dated_df(spark, (FIRST, "old")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "rename", fail_rename)
        BatchTable(spark, str(tmp_path)).replace(
            1, make_dated_df(spark, (FIRST, "lost"))
        )
    table = BatchTable(spark, str(tmp_path))
    assert to_sorted_tuples(table.read()) == [(FIRST, "old")]
    table.replace(1, make_dated_df(spark, (FIRST, "new")))
    assert to_sorted_tuples(table.read()) == [(FIRST, "new")]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic edge cases for quoting, escaping, encoding and null handling.
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a "b"',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "é\U0001f4f0",
    ]
    values += [
        "a\nb",
        "a\r\nb",
        "\r",
        "a\r",
        "\n",
        "\t",
        "\x00",
        "\ufeff",
        ' "a"',
        '"a" ',
    ]
    df = spark.createDataFrame(pa.table({"a": values, "b": values[::-1], "c": values}))
    write_csv(df, f"{tmp_path}/csv")
    assert_same_rows(read_csv(spark, [f"{tmp_path}/csv"], df.schema), df)


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files
    assert all(
        Path(shared_folder(spark).removeprefix("file:")).as_posix() in file
        for file in files
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_table_compresses_hex_ids(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "left(md5(string(id)), 16) AS session_id"
    )
    table = BatchTable(spark, str(tmp_path))
    table.append(0, ids_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 12 * 20_000
    )
    assert_same_rows(table.read(), ids_df)
