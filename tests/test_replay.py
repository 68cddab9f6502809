"""Tests for replaying archived data through streaming jobs."""

from hashlib import sha256

import pytest

from readerpulse.jobs import STREAMS
from readerpulse.sources.inputs import Inputs
from readerpulse.sql_spec import load_statement
from readerpulse.streaming.replay import replay
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import day, hit, snapshot, write_inputs
from tests.work import measured

REPLAY_JOBS = [
    "inactivity_alerts",
    "live_bins",
    "subscriber_usage",
    "visits",
    "weekly_usage",
]


@pytest.mark.parametrize("name", REPLAY_JOBS)
def test_batches_are_staged_without_sort_or_shuffle_even_if_one_is_empty(
    spark, tmp_path, name
):
    hits = [hit("u", 60), hit("u", 9), hit("v", 3), hit("v", 59, load_date=day(1))]
    data_dir = write_inputs(
        tmp_path, activity=hits, account_snapshots=[snapshot("u", 60), snapshot("v", 3)]
    )
    with measured(spark) as metrics:
        result = replay(STREAMS[name](Inputs(spark, data_dir), str(tmp_path / "job")))
    plans = [event.get("physicalPlanDescription", "") for event in metrics.events]
    staging_plans = [plan for plan in plans if "/waiting/" in plan]
    assert staging_plans and not any(
        "Sort" in plan or "Exchange" in plan for plan in staging_plans
    )
    assert_same_rows(result, run_sql(load_statement(f"stream_{name}"), data_dir))


def test_staged_batches_compress_hex_ids(spark, tmp_path):
    hits = [
        hit("u", 9, hit_id=1, session_id=sha256(bytes(i)).hexdigest())
        for i in range(5000)
    ]
    job = STREAMS["section_readership"](
        Inputs(spark, write_inputs(tmp_path, activity=hits)), str(tmp_path / "job")
    )
    with measured(spark) as metrics:
        result = replay(job)
    assert metrics.written_bytes() < 48 * len(hits)
    assert to_sorted_tuples(result) == [(day(9), "Other", 5000, 1, 0)]
