"""End-to-end tests for the weekly run: settings, restarts, reruns, exports, backfills and restatements."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from readerpulse.config import WEEK
from readerpulse.plans import history
from readerpulse.plans.journal import FAILED, RunJournal
from readerpulse.plans.tables import EXTRACTS
from readerpulse.plans.weekly_run import RunInterrupted, run_week
from readerpulse.settings import load_settings
from readerpulse.sql_spec import load_statement
from readerpulse.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import RUN_DATE, day, hit, snapshot, write_inputs


def stop_after(last_table):
    def hook(tables):
        if last_table in tables:
            raise RunInterrupted(last_table)

    return hook


def test_load_settings_ignores_case_and_rejects_unknown_environment():
    assert load_settings("PROD", "/data").output_dir == "/data/prod/tables"
    assert load_settings("Dev", "/data").output_dir == "/data/dev/tables"
    with pytest.raises(ValueError, match="staging"):
        load_settings("staging", "/data")


def test_legacy_faults_flag_reproduces_legacy_output(spark, awkward_dir, tmp_path):
    warehouse = run_week(
        spark,
        awkward_dir,
        replace(load_settings("dev", str(tmp_path)), legacy_faults=True),
        RUN_DATE,
    )
    for table in (
        "engagement_current",
        "section_windows",
        "section_current",
        "dash_metrics",
    ):
        expected = run_sql(
            load_statement(f"{EXTRACTS.get(table, table)}_legacy"), awkward_dir
        )
        assert_same_rows(warehouse.read(table), expected)


def test_restart_rebuilds_tables_overwritten_by_another_run(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        activity=[hit("u", 9), hit("u", 16)],
        account_snapshots=[snapshot("u", 9)],
    )
    settings = load_settings("dev", str(tmp_path))
    for run_date in (RUN_DATE, RUN_DATE - WEEK, RUN_DATE):
        with pytest.raises(RunInterrupted):
            run_week(spark, data_dir, settings, run_date, stop_after("usage_master"))
        stored_df = Warehouse(spark, settings.output_dir).read("usage_master")
        assert set(to_sorted_tuples(stored_df, "period_current")) == {(run_date,)}


def test_rerun_rebuilds_completed_date_without_duplicates(spark, tmp_path):
    settings = load_settings("dev", str(tmp_path))
    for num_events in (1, 2):
        tables = {
            "activity": [hit("u", 9)] * num_events,
            "account_snapshots": [snapshot("u", 9)],
        }
        warehouse = run_week(
            spark,
            write_inputs(tmp_path / str(num_events), **tables),
            settings,
            RUN_DATE,
        )
        assert (
            to_sorted_tuples(warehouse.read_runs("section_rollup"), "events_value")
            == [(num_events,)] * 4
        )


def test_missing_source_fails_run_before_writing_history(spark, tmp_path):
    settings = load_settings("dev", str(tmp_path))
    with pytest.raises(AnalysisException):
        run_week(spark, str(tmp_path / "nowhere"), settings, RUN_DATE)
    warehouse = Warehouse(spark, settings.output_dir)
    assert RunJournal(warehouse, RUN_DATE).status == FAILED
    assert warehouse.run_dates("engagement_rollup") == []


def test_extract_contains_current_run_and_history_retains_all_runs(
    spark, awkward_dir, tmp_path
):
    extract_df = history.engagement_current(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        extract_df, run_sql(load_statement("engagement_rollup"), awkward_dir)
    )
    previous_run_df = Warehouse(spark, str(tmp_path)).read_runs(
        "engagement_rollup", [RUN_DATE - WEEK]
    )
    assert_same_rows(
        previous_run_df,
        run_sql(load_statement("engagement_rollup", RUN_DATE - WEEK), awkward_dir),
    )


def test_section_extract_and_csv_export_match_rollups(spark, awkward_dir):
    for job, rollup in [
        (history.section_current, "section"),
        (history.extract_csv_export, "engagement"),
    ]:
        assert_same_rows(
            job(spark, awkward_dir),
            run_sql(load_statement(f"{rollup}_rollup"), awkward_dir),
        )


def test_backfill_overwrites_only_given_dates(spark, awkward_dir, tmp_path):
    history.history_backfill(spark, awkward_dir, [RUN_DATE, day(14)], str(tmp_path))
    history.history_backfill(
        spark, awkward_dir, [day(4), RUN_DATE, RUN_DATE], str(tmp_path)
    )
    expected_sql = " UNION ALL ".join(
        f"({load_statement('section_rollup', run)})"
        for run in (day(14), day(4), RUN_DATE)
    )
    stored_df = Warehouse(spark, str(tmp_path)).read_runs("section_rollup")
    assert_same_rows(stored_df, run_sql(expected_sql, awkward_dir))


def test_restatement_reports_late_arriving_hits_only_once(spark, tmp_path):
    late_load = {"load_date": day(-1)}
    hits = [
        hit("punctual", 9),
        hit("late", 9),
        hit("late", 9, **late_load),
        hit("new", 9, **late_load),
    ]
    rows = [snapshot(user, 9) for user in ("punctual", "late", "new")]
    data_dir = write_inputs(tmp_path, activity=hits, account_snapshots=rows)
    output_dir = str(tmp_path / "out")
    changes_df = history.history_restatement(spark, data_dir, output_dir=output_dir)
    assert set(
        to_sorted_tuples(
            changes_df,
            "userid",
            "change_type",
            "old_events",
            "new_events",
            "changed_bins",
        )
    ) == {
        ("late", "changed", 1, 2, 0),
        ("new", "added", None, 1, None),
        ("punctual", "changed", 1, 1, 2),
    }
    assert (
        to_sorted_tuples(
            history.history_restatement(spark, data_dir, output_dir=output_dir)
        )
        == []
    )


def test_restart_after_partial_failure_skips_completed_tables(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path, activity=[hit("u", 9)], account_snapshots=[snapshot("u", 9)]
    )
    settings = load_settings("dev", str(tmp_path))
    original_replace = Warehouse.replace
    attempts = []

    def fail_once(self, table, df):
        attempts.append(table)
        if table == "dash_metrics" and attempts.count(table) == 1:
            raise OSError("made to fail")
        return original_replace(self, table, df)

    monkeypatch.setattr(Warehouse, "replace", fail_once)
    with pytest.raises(OSError):
        run_week(spark, data_dir, settings, RUN_DATE)
    warehouse = run_week(spark, data_dir, settings, RUN_DATE)
    assert (attempts.count("dash_metrics"), attempts.count("metrics_binned")) == (2, 1)
    for table in ("dash_metrics", "metrics_binned", *EXTRACTS):
        assert_same_rows(
            warehouse.read(table),
            run_sql(load_statement(EXTRACTS.get(table, table)), data_dir),
        )
