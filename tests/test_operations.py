"""Tests for maintaining published tables: schema validation, write failures, reuse, repairs and erasure."""

from dataclasses import replace
from pathlib import Path
from shutil import copytree
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from readerpulse.config import ONE_WEEK, WEEK
from readerpulse.jobs import find_jobs
from readerpulse.plans import history
from readerpulse.plans.erasure import erase_readers
from readerpulse.plans.journal import FAILED, RunJournal
from readerpulse.plans.publishing import publish, read_published
from readerpulse.plans.run_plan import (
    PUBLISHED_DIR_SETTING,
    LegacyRunPlan,
    OverallRunPlan,
    RunPlan,
)
from readerpulse.plans.tables import EXTRACTS
from readerpulse.plans.weekly_run import RunInterrupted, run_week
from readerpulse.settings import load_settings
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SchemaMismatchError
from readerpulse.sql_spec import load_statement
from readerpulse.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import RUN_DATE, day, hit, snapshot, write_inputs, write_table
from tests.test_weekly_run import stop_after
from tests.work import measured

HITS = [hit("u", 9, time_spent_secs=60.0), hit("u", 16), hit("v", 9)]
SNAPSHOTS = [snapshot(user, days_back) for user in "uv" for days_back in (9, 16)]
ROLLUPS = [*EXTRACTS.values(), *EXTRACTS]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), activity=HITS, account_snapshots=SNAPSHOTS
    )


@pytest.fixture(scope="module")
def finished_run(spark, data_dir, tmp_path_factory):
    return run_week(
        spark,
        data_dir,
        load_settings("dev", str(tmp_path_factory.mktemp("run"))),
        RUN_DATE,
    ).root


@pytest.fixture
def settings(finished_run, tmp_path):
    """Return settings for an isolated environment containing a copy of the completed weekly run."""
    settings = load_settings("dev", str(tmp_path))
    copytree(finished_run, settings.output_dir)
    return settings


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.output_dir)


@pytest.fixture
def with_late_hit(spark, tmp_path):
    return Inputs(
        spark,
        write_inputs(
            tmp_path / "late",
            activity=[*HITS, hit("u", 9)],
            account_snapshots=SNAPSHOTS,
        ),
    )


def data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


def last_weeks_events(warehouse, table):
    predicate = f"userid = 'u' AND period_current = '{RUN_DATE}' AND product_usage_duration = '{ONE_WEEK.label}'"
    return set(
        to_sorted_tuples(
            read_published(warehouse, table).where(predicate), "events_value"
        )
    )


def test_schema_mismatch_fails_run_backfill_and_restatement_before_any_write(
    spark, settings, warehouse, tmp_path
):
    changed_dir = write_inputs(tmp_path / "changed")
    files_before = data_files(warehouse)
    for table, column in (
        ("account_snapshots", "subscription_status_code"),
        ("activity", "product"),
    ):
        file = f"{changed_dir}/{table}.parquet"
        pq.write_table(pq.read_table(file).rename_columns({column: "renamed"}), file)
    for job in (
        lambda: run_week(spark, changed_dir, settings, RUN_DATE),
        lambda: history.history_backfill(
            spark, changed_dir, [RUN_DATE], warehouse.root
        ),
        lambda: history.history_restatement(
            spark, changed_dir, RUN_DATE, warehouse.root
        ),
        lambda: history.rebuild_runs(Inputs(spark, changed_dir), warehouse, [RUN_DATE]),
    ):
        with pytest.raises(
            SchemaMismatchError,
            match="(?s)product .* missing.*subscription_status_code .* missing",
        ):
            job()
    assert data_files(warehouse) == files_before
    assert RunJournal(warehouse, RUN_DATE).status == FAILED


def test_schema_check_detects_column_missing_only_from_latest_file(spark, tmp_path):
    write_table(tmp_path / "activity.parquet/1.parquet", "activity", HITS)
    invalid_table = pq.read_table(tmp_path / "activity.parquet").drop_columns("product")
    pq.write_table(invalid_table, tmp_path / "activity.parquet/2.parquet")
    with pytest.raises(SchemaMismatchError, match="product"):
        Inputs(spark, str(tmp_path)).check("activity")


def test_restart_with_different_rules_recomputes_from_scratch(
    spark, data_dir, settings
):
    with pytest.raises(RunInterrupted):
        run_week(
            spark,
            data_dir,
            replace(settings, legacy_faults=True),
            RUN_DATE,
            stop_after("window_usage"),
        )
    extract_df = run_week(spark, data_dir, settings, RUN_DATE).read("section_current")
    assert_same_rows(extract_df, run_sql(load_statement("section_rollup"), data_dir))


def test_config_file_sets_source_location_and_shards_are_selected_by_filename(
    spark, data_dir, tmp_path
):
    header = (
        "mpc,note,cpn,subscription_status_code,print_or_digi_flag,contract_start_date\n"
    )
    (tmp_path / "accounts").mkdir()
    (tmp_path / f"accounts/accounts_{day(9):%Y%m%d}.csv").write_text(
        header + "MP1,,v,Active,Digital,2023-01-01\n"
    )
    (tmp_path / f"accounts/accounts_{day(92):%Y%m%d}.csv").write_text(
        "too old to be opened\n"
    )
    (tmp_path / "own.toml").write_text(
        'output_dir = "out"\nexport_dir = "csv"\nsources.account_snapshots = { location = "accounts", sharded = true }'
    )
    warehouse = run_week(
        spark,
        data_dir,
        load_settings(str(tmp_path / "own.toml"), str(tmp_path)),
        RUN_DATE,
    )
    assert set(
        to_sorted_tuples(warehouse.read("section_current"), "userid", "mpc_current")
    ) == {("v", "MP1")}


def test_reports_reuse_published_run_set_in_session_config(spark, data_dir, warehouse):
    spark.conf.set(PUBLISHED_DIR_SETTING, warehouse.root)
    try:
        with measured(spark) as metrics:
            for name in ("device_mix_churn", "pre_churn_trajectory"):
                assert_same_rows(
                    find_jobs()[name](spark, data_dir),
                    run_sql(load_statement(name), data_dir),
                )
    finally:
        spark.conf.unset(PUBLISHED_DIR_SETTING)
    assert metrics.scans("customer_id") == metrics.scans("cpn") == 0


def test_tables_are_not_reused_if_overwritten_or_date_source_or_rules_differ(
    spark, data_dir, empty_dir, warehouse
):
    def is_reused(plan_cls=RunPlan, source_dir=data_dir, run_date=RUN_DATE):
        return plan_cls.open(
            spark, source_dir, run_date, published_dir=warehouse.root
        ).has_stored("usage_master")

    assert is_reused() and is_reused(OverallRunPlan)
    assert not (
        is_reused(LegacyRunPlan)
        or is_reused(source_dir=empty_dir)
        or is_reused(run_date=RUN_DATE - WEEK)
    )
    publish(
        RunPlan(Inputs(spark, data_dir), RUN_DATE - WEEK), warehouse, "usage_master"
    )
    assert not is_reused()


def test_restatement_updates_both_history_tables_and_both_extracts(
    warehouse, with_late_hit
):
    history.restate_run(with_late_hit, warehouse, RUN_DATE)
    assert [last_weeks_events(warehouse, table) for table in ROLLUPS] == [{(2,)}] * 4


def test_sync_detects_and_repairs_inconsistent_run_dates(warehouse, with_late_hit):
    publish(RunPlan(with_late_hit, RUN_DATE), warehouse, "engagement_rollup")
    publish(OverallRunPlan(with_late_hit, RUN_DATE - WEEK), warehouse, "section_rollup")
    # User u's event count changes in four windows, and user v drops from High to Low in the one where they were tied.
    assert to_sorted_tuples(
        history.sync_histories(with_late_hit, warehouse, RUN_DATE)
    ) == [(RUN_DATE - WEEK, 4), (RUN_DATE, 5)]
    assert [last_weeks_events(warehouse, table) for table in ROLLUPS] == [{(2,)}] * 4

    history_files = {file for file in data_files(warehouse) if "_rollup" in str(file)}
    assert to_sorted_tuples(
        history.sync_histories(with_late_hit, warehouse, RUN_DATE)
    ) == [(RUN_DATE - WEEK, 0), (RUN_DATE, 0)]
    assert history_files <= data_files(warehouse)


def test_failed_erasure_completes_on_retry_and_leaves_no_residual_data(
    spark, warehouse, monkeypatch
):
    def fail_write(*_):
        raise OSError("made to fail")

    user_ids_df = spark.sql(
        "SELECT explode(array('u', 'u', NULL, 'unknown')) AS userid"
    )
    retained_rows = to_sorted_tuples(
        warehouse.read("metrics_binned").where("userid = 'v'")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace_runs", fail_write)
        erase_readers(warehouse, user_ids_df)
    counts_df = erase_readers(warehouse, user_ids_df).where(
        "table_name IN ('usage_master', 'section_rollup')"
    )
    assert to_sorted_tuples(counts_df) == [
        ("section_rollup", RUN_DATE, 4, 1, 4, 1),
        ("usage_master", RUN_DATE, 0, 0, 2, 1),
    ]

    file_contents = [
        pq.ParquetFile(file).read().to_pydict() for file in data_files(warehouse)
    ]
    assert {
        user for columns in file_contents for user in columns.get("userid", [])
    } == {"v"}
    assert to_sorted_tuples(warehouse.read("metrics_binned")) == retained_rows
    assert RunJournal(warehouse, RUN_DATE).vouches_for("dash_metrics")


def test_rebuilds_multiple_run_dates_with_legacy_faults(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    dates = [RUN_DATE - WEEK, RUN_DATE]
    history.rebuild_runs(
        Inputs(spark, awkward_dir), warehouse, dates, legacy_faults=True
    )
    for table in EXTRACTS.values():
        expected_sql = " UNION ALL ".join(
            f"({load_statement(f'{table}_legacy', run_date)})" for run_date in dates
        )
        assert_same_rows(warehouse.read_runs(table), run_sql(expected_sql, awkward_dir))


def test_erasure_rewrites_tables_concurrently(spark, warehouse, monkeypatch):
    extract_barrier = Barrier(len(EXTRACTS), timeout=30)
    original_replace = Warehouse.replace

    def wait_then_replace(self, table, df):
        if table in EXTRACTS:
            extract_barrier.wait()
        return original_replace(self, table, df)

    monkeypatch.setattr(Warehouse, "replace", wait_then_replace)
    erase_readers(warehouse, spark.sql("SELECT 'u' AS userid"))
    assert [
        set(to_sorted_tuples(read_published(warehouse, table), "userid"))
        for table in ROLLUPS
    ] == [{("v",)}] * 4


def test_sync_writes_each_extract_once(warehouse, with_late_hit, monkeypatch):
    publish(RunPlan(with_late_hit, RUN_DATE), warehouse, "engagement_rollup")
    written_tables = []
    original_replace = Warehouse.replace

    def record_then_replace(self, table, df):
        written_tables.append(table)
        return original_replace(self, table, df)

    monkeypatch.setattr(Warehouse, "replace", record_then_replace)
    history.sync_histories(with_late_hit, warehouse, RUN_DATE)
    assert sorted(written_tables) == sorted(EXTRACTS)
    assert [last_weeks_events(warehouse, table) for table in ROLLUPS] == [{(2,)}] * 4
