"""Tests that replay scales to more users by increasing task count rather than task size."""

from hashlib import sha256

import pytest

from readerpulse.jobs import STREAMS
from readerpulse.sources.inputs import Inputs
from readerpulse.sql_spec import load_statement
from readerpulse.streaming.replay import replay
from tests import test_tuning
from tests.compare import assert_same_rows, run_sql
from tests.tables import hit, snapshot, write_inputs
from tests.work import measured

tiny_tasks = test_tuning.tiny_tasks

SCALED_JOBS = [
    "inactivity_alerts",
    "live_bins",
    "subscriber_usage",
    "visits",
    "weekly_usage",
]


@pytest.mark.parametrize("name", SCALED_JOBS)
def test_max_task_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, tiny_tasks, name
):
    original_conf = spark.conf.getAll
    max_task_records = []
    for num_users in (100, 500):
        users = [sha256(bytes(i)).hexdigest() for i in range(num_users)]
        data_dir = write_inputs(
            tmp_path / str(num_users),
            activity=[hit(user, days_back) for user in users for days_back in (9, 3)],
            account_snapshots=[snapshot(user, 3) for user in users],
        )
        with measured(spark) as metrics:
            result = replay(
                STREAMS[name](Inputs(spark, data_dir), f"{data_dir}/job"), deliveries=1
            )
        assert_same_rows(result, run_sql(load_statement(f"stream_{name}"), data_dir))
        tasks = (
            event["Task Metrics"]
            for event in metrics.events
            if event["Event"] == "SparkListenerTaskEnd"
        )
        max_task_records.append(
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        )
    assert 0 < max_task_records[1] < 3 * max_task_records[0]
    assert spark.conf.getAll == original_conf
