"""Tests that Spark settings are tuned to the input size and restored when the job ends."""

from hashlib import sha256

import pytest

from readerpulse.plans.history import history_backfill
from readerpulse.plans.weekly_run import RunInterrupted, run_week
from readerpulse.settings import load_settings
from readerpulse.sources.inputs import Inputs
from readerpulse.sql_spec import load_statement
from readerpulse.tuning import SOURCE_BYTES_SETTING, scale_parallelism
from tests.compare import assert_same_rows, run_sql
from tests.tables import RUN_DATE, article, hit, snapshot, write_inputs
from tests.test_weekly_run import stop_after
from tests.work import measured


@pytest.fixture
def tiny_tasks(spark):
    """Spread a few kilobytes of input across all cores. AQE would otherwise coalesce partitions smaller than 1 MB."""
    settings = {
        SOURCE_BYTES_SETTING: 16_000 // spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    for name, size in settings.items():
        spark.conf.set(name, str(size))
    yield
    for name in settings:
        spark.conf.unset(name)


def test_backfill_max_task_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, tiny_tasks
):
    max_task_records = []
    for num_users in (100, 500):
        users = [sha256(bytes(i)).hexdigest() for i in range(num_users)]
        data_dir = write_inputs(
            tmp_path / str(num_users),
            activity=[hit(user, 40, content_id="1") for user in users],
            account_snapshots=[snapshot(user, 40) for user in users],
            content_catalogue=[article("1", "Law", 60)],
        )
        with measured(spark) as metrics:
            result = history_backfill(spark, data_dir)
        assert_same_rows(result, run_sql(load_statement("history_backfill"), data_dir))
        tasks = [
            event
            for event in metrics.events
            if event["Event"] == "SparkListenerTaskEnd"
        ]
        last_stage_metrics = [
            task["Task Metrics"]
            for task in tasks
            if task["Stage ID"] == tasks[-1]["Stage ID"]
        ]
        max_task_records.append(
            max(
                task["Output Metrics"]["Records Written"] for task in last_stage_metrics
            )
        )
    assert 0 < max_task_records[1] < 3 * max_task_records[0]


def test_scale_parallelism_restores_conf_on_failure(spark, awkward_dir, tiny_tasks):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), scale_parallelism(Inputs(spark, awkward_dir)):
        assert spark.conf.getAll != original_conf
        raise OSError("made to fail")
    assert spark.conf.getAll == original_conf


def test_weekly_run_disables_two_level_hash_map_and_restores_conf_on_interrupt(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    with measured(spark) as metrics, pytest.raises(RunInterrupted):
        run_week(
            spark,
            awkward_dir,
            load_settings("dev", str(tmp_path)),
            RUN_DATE,
            stop_after("usage_master"),
        )
    queries = [
        event
        for event in metrics.events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    (usage_query,) = (
        query
        for query in queries
        if "/usage_master" in query["physicalPlanDescription"]
    )
    assert (
        usage_query["modifiedConfigs"].get(
            "spark.sql.codegen.aggregate.map.twolevel.enabled"
        )
        == "false"
    )
    assert spark.conf.getAll == original_conf
