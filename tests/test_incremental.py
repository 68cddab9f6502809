"""Tests that streaming and incremental results are independent of batching, arrival order and replays."""

from contextlib import contextmanager
from datetime import datetime, time

import pytest
from pyspark.errors import StreamingQueryException

from readerpulse.jobs import STREAMS
from readerpulse.plans.incremental import SubscriberStateTable, usage_master_incremental
from readerpulse.sources.inputs import Inputs
from readerpulse.sql_spec import load_statement
from readerpulse.storage.batch_table import BatchTable
from readerpulse.streaming.replay import replay
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import (
    generate_edge_case_tables,
    day,
    hit,
    snapshot,
    write_inputs,
    write_table,
)
from tests.work import measured


class Feed:
    """Writes rows to a streaming job's landing directory and restarts the job from its checkpoint each time."""

    def __init__(self, spark, name, data_dir, folder):
        self._open_job = lambda: STREAMS[name](
            Inputs(spark, data_dir), str(folder / "job")
        )
        self._landing = folder / "landing"
        self._deliveries = 0

    def deliver(self, **tables):
        for table, rows in tables.items():
            self._deliveries += 1
            write_table(
                self._landing / table / f"{self._deliveries}.parquet", table, rows
            )
        job = self._open_job()
        job.start(str(self._landing)).awaitTermination()
        return job


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda name: Feed(spark, name, write_inputs(tmp_path / "inputs"), tmp_path)


@contextmanager
def stop_inside_batch(monkeypatch, number):
    """Inject a failure after the job's first table commits batch `number`."""
    write_batch = BatchTable.replace

    def write_then_fail(table, batch_id, *args, **kwargs):
        write_batch(table, batch_id, *args, **kwargs)
        if batch_id == number:
            raise OSError("made to fail")

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "replace", write_then_fail)
        yield


def split_out_of_order(table, rows):
    """Split rows into three batches: recent rows, old rows, then late-arriving rows from the last month."""
    date_column = "activity_date" if table == "activity" else "dt"
    batches = [[], [], []]
    for i, row in enumerate(rows):
        batches[
            (
                1
                if row[date_column] < day(45)
                else 2 if row[date_column] > day(30) and i % 3 == 0 else 0
            )
        ].append(row)
    return batches


def split_by_load_date(_, rows):
    sorted_rows = sorted(rows, key=lambda row: row["load_date"])
    return [sorted_rows[:300], sorted_rows[300:900], sorted_rows[900:]]


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_handles_late_data_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    split = split_by_load_date if name == "activity_ingest" else split_out_of_order
    tables = generate_edge_case_tables(seed=1)
    first, second, third = (
        {table: split(table, tables[table])[n] for table in STREAMS[name].feeds}
        for n in range(3)
    )
    monkeypatch.setattr("readerpulse.storage.batch_table.MAX_FOLDERS_PER_SPLIT", 2)
    feed = Feed(spark, name, awkward_dir, tmp_path)
    feed.deliver(**first)
    with stop_inside_batch(monkeypatch, 1), pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        feed.deliver(**second)
    assert_same_rows(
        feed.deliver(**third).result(),
        run_sql(load_statement(f"stream_{name}"), awkward_dir),
    )


def test_late_hit_merges_visits_and_hit_beyond_allowed_lateness_is_quarantined(feed_of):
    feed = feed_of("visits")
    assert (
        feed.deliver(activity=[hit("u", 8, "23:40"), hit("u", 7, "00:40")])
        .result()
        .count()
        == 2
    )
    late_hits = [
        hit("u", 7, "00:10", load_date=day(-1)),
        hit("too_late", 7, load_date=day(-2)),
    ]
    job = feed.deliver(activity=late_hits)
    start = datetime.combine(day(8), time(23, 40))
    end = datetime.combine(day(7), time(0, 40))
    assert to_sorted_tuples(job.result()) == [("u", start, end, 3, 3)]
    assert to_sorted_tuples(job.late_hits.read(), "customer_id") == [("too_late",)]


def test_replay_rejects_stream_with_existing_data(feed_of):
    job = feed_of("visits").deliver(activity=[hit("u", 8)])
    with pytest.raises(FileExistsError):
        replay(job)


def test_inactivity_alert_is_raised_by_event_time_then_closed_then_retracted(feed_of):
    feed = feed_of("inactivity_alerts")
    steps = [
        ([hit("u", 40), hit("other", 27)], []),
        ([hit("other", 26)], [("u", day(40), day(26), None)]),
        ([hit(None, 0)], [("u", day(40), day(26), None)]),
        ([hit("u", 20)], [("u", day(40), day(26), day(20))]),
        ([hit("u", 30)], []),
    ]
    for hits, expected_alerts in steps:
        assert to_sorted_tuples(feed.deliver(activity=hits).result()) == expected_alerts


def test_churn_label_is_emitted_after_next_week_completes_and_corrected_by_late_shard(
    feed_of,
):
    feed = feed_of("churn_labels")
    steps = [
        ([snapshot("u", 15), snapshot(None, 9)], []),
        ([snapshot(None, 8)], [("u", day(15), 1)]),
        ([snapshot("u", 12)], [("u", day(15), 0)]),
    ]
    for snapshots, expected_labels in steps:
        result_df = feed.deliver(account_snapshots=snapshots).result()
        assert (
            to_sorted_tuples(result_df, "userid", "period_active", "outcome_churn")
            == expected_labels
        )


def test_weekly_usage_processes_new_loads_after_failure_without_double_counting(
    spark, tmp_path, monkeypatch
):
    first, second, late = (
        hit("u", 20, session_id="s", time_spent_secs=10.0, load_date=day(n))
        for n in (20, 9, 1)
    )

    def run(*hits):
        data_dir = write_inputs(tmp_path / f"inputs{len(hits)}", activity=hits)
        return usage_master_incremental(
            spark, data_dir, load_cutoffs=(), output_dir=str(tmp_path / "out")
        )

    run(first)
    with stop_inside_batch(monkeypatch, 1), pytest.raises(OSError):
        run(first, second)
    for _ in range(2):
        actual = to_sorted_tuples(
            run(first, second, late),
            "product",
            "active_days",
            "events",
            "sessions",
            "dwell_mins",
        )
        assert actual == [("All", 1, 3, 1, 1.0), ("Site", 1, 3, 1, 1.0)]


def test_weekly_usage_includes_new_rows_for_already_processed_load_date(
    spark, tmp_path
):
    hits = [hit("u", 9), hit("u", 9), hit("u", 9, load_date=day(8))]
    for hit_count in (1, 2, 2, 3, 3):
        data_dir = write_inputs(
            tmp_path / f"inputs{hit_count}", activity=hits[:hit_count]
        )
        result_df = usage_master_incremental(
            spark, data_dir, load_cutoffs=(), output_dir=str(tmp_path / "out")
        )
        assert to_sorted_tuples(result_df, "events") == [(hit_count,)] * 2


def test_duplicate_of_quarantined_hit_is_dropped_after_its_product_is_listed(
    feed_of, tmp_path
):
    feed = feed_of("activity_ingest")
    original_hit = hit("u", 9, product="New")
    feed.deliver(activity=[original_hit])
    write_table(
        tmp_path / "inputs/product_rules.parquet",
        "product_rules",
        [{"product_name": "new"}],
    )
    job = feed.deliver(
        activity=[original_hit | {"load_date": day(2)}, hit("v", 2, product="New")]
    )
    assert to_sorted_tuples(job.result(), "destination", "hits") == [
        ("clean", 1),
        ("quarantine", 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "weekly_usage",
        "live_bins",
        "section_readership",
        "subscriber_usage",
        "activity_ingest",
    ],
)
def test_small_late_batch_shuffles_and_writes_few_rows_without_broadcast(
    spark, feed_of, no_broadcast, tmp_path, name
):
    initial_hits = [hit(f"u{i}", 3, content_id=f"a{i}") for i in range(2000)]
    late_hits = [
        initial_hits[0] | {"load_date": day(0)},
        hit("u1", 3, load_date=day(0)),
        hit("new", 3, load_date=day(0)),
    ]
    snapshots = [snapshot(user, 3) for user in ("u0", "new", "idle")]
    feed = feed_of(name)
    feed.deliver(activity=initial_hits, account_snapshots=snapshots)
    with measured(spark) as metrics:
        job = feed.deliver(activity=late_hits)
    assert metrics.shuffled_rows() < 100 and metrics.written_rows() < 100
    full_data_dir = write_inputs(
        tmp_path / "whole",
        activity=initial_hits + late_hits,
        account_snapshots=snapshots,
    )
    assert_same_rows(
        job.result(), run_sql(load_statement(f"stream_{name}"), full_data_dir)
    )
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_subscriber_state_upsert_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    snapshots_df = Inputs(spark, awkward_dir).snapshots
    for condition in ("year(dt) = 2024", "year(dt) = 2023", "month(dt) IN (1, 12)"):
        SubscriberStateTable(spark, str(tmp_path)).merge(snapshots_df.where(condition))
    expected = run_sql(load_statement("subscriber_state_upsert"), awkward_dir)
    assert_same_rows(SubscriberStateTable(spark, str(tmp_path)).read(), expected)


def test_section_readership_does_not_store_reader_article_pairs(
    spark, feed_of, no_broadcast
):
    views = [
        hit(f"u{reader_id}", 3, content_id=f"a{article_id}")
        for reader_id in range(40)
        for article_id in range(50)
    ]
    with measured(spark) as metrics:
        job = feed_of("section_readership").deliver(activity=views)
    assert to_sorted_tuples(job.result()) == [(day(3), "Other", 2000, 40, 50)]
    assert metrics.written_rows() < 100
