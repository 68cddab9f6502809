import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from readerpulse.reports.audits import activity_drop_audit
from readerpulse.sources.account_shards import load_shards
from readerpulse.sources.schemas import SchemaMismatchError
from readerpulse.storage.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.tables import day, hit, write_inputs

HEADER = "cpn,subscription_status_code,mpc,print_or_digi_flag,contract_start_date\n"


def deliver(folder, days_back, *customers, header=HEADER):
    """Write a single-file CSV shard of synthetic customer records."""
    folder.mkdir(exist_ok=True)
    records = "".join(f'{customer},Active,MP1,,""\n' for customer in customers)
    (folder / f"accounts_{day(days_back):%Y%m%d}.csv").write_text(header + records)


def test_load_shards_selects_by_filename_and_overwrites_matching_dates(spark, tmp_path):
    shard_dir = tmp_path / "shards"
    table_path = str(tmp_path / "table")
    for days_back, customer in [(9, "too_old"), (5, "a"), (3, "b"), (2, "c")]:
        deliver(shard_dir, days_back, customer)
    (shard_dir / "accounts_notes.txt").write_text("not a shard")
    loaded_df = load_shards(spark, str(shard_dir), table_path, day(5), day(1))
    assert to_sorted_tuples(loaded_df, "cpn", "dt") == [
        ("a", day(5)),
        ("b", day(3)),
        ("c", day(2)),
    ]
    assert set(
        to_sorted_tuples(loaded_df, "print_or_digi_flag", "contract_start_date")
    ) == {(None, "")}

    deliver(shard_dir, 3, "corrected", "corrected")
    deliver(shard_dir, 2)
    reloaded_df = load_shards(spark, str(shard_dir), table_path, day(3), day(2))
    assert to_sorted_tuples(reloaded_df, "cpn", "dt") == [
        ("a", day(5)),
        ("corrected", day(3)),
        ("corrected", day(3)),
    ]


def test_load_shards_returns_empty_table_for_range_without_shards(spark, tmp_path):
    assert (
        to_sorted_tuples(
            load_shards(
                spark, str(tmp_path / "none"), str(tmp_path / "table"), day(5), day(1)
            )
        )
        == []
    )


def test_load_shards_fails_on_header_mismatch(spark, tmp_path):
    deliver(tmp_path / "shards", 3, "a", header="mpc,cpn,status,type,start\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_shards(
            spark, str(tmp_path / "shards"), str(tmp_path / "table"), day(5), day(1)
        )


def test_rejected_hits_in_window_are_quarantined_with_reason(spark, tmp_path):
    hits = [
        hit("kept", 9),
        hit(None, 9),
        hit("a", 9, product=None),
        hit("b", 9, product="?"),
        hit(None, 2),
    ]
    activity_drop_audit(
        spark, write_inputs(tmp_path, activity=hits), output_dir=str(tmp_path / "out")
    )
    quarantine_df = Warehouse(spark, str(tmp_path / "out")).read("activity_quarantine")
    actual = to_sorted_tuples(quarantine_df, "reason", "customer_id")
    assert actual == [
        ("no_customer", None),
        ("no_product", "a"),
        ("unlisted_product", "b"),
    ]


def test_audit_raises_on_missing_columns_or_type_mismatch(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    pq.write_table(pa.table({"hit_id": ["1"]}), tmp_path / "activity.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="hit_id should be bigint but is string; customer_id .* missing",
    ):
        activity_drop_audit(spark, data_dir)
