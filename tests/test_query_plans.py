"""Query plan and shuffle checks that keep the main jobs efficient on a cluster."""

import re

import pytest

from readerpulse.config import ONE_WEEK
from readerpulse.jobs import find_jobs
from readerpulse.plans.history import history_backfill
from readerpulse.plans.run_plan import RunPlan
from readerpulse.reports.readership import top_articles_by_section
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.sql_spec import load_statement
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import RUN_DATE, article, day, hit, snapshot, write_inputs
from tests.work import measured


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan(spark, awkward_dir):
    return RunPlan.open(spark, awkward_dir, RUN_DATE)


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_usage_master_scans_activity_once_with_date_filter_pushdown(plan, explain):
    plan_text = explain(plan.usage_master)
    assert plan_text.count("activity.parquet") == 1
    assert (
        "GreaterThanOrEqual(activity_date,2023-11-06), LessThanOrEqual(activity_date,2024-01-28)"
        in plan_text
    )
    assert "content_id" not in plan_text
    assert count_shuffles(plan_text) == 2


def test_binning_prunes_session_id_and_avoids_shuffle_by_user(plan, explain):
    assert "session_id" not in explain(plan.ranked_usage)
    assert count_shuffles(explain(plan.metrics_binned)) == 0
    assert "hashpartitioning(userid" not in explain(plan.metrics_wide)


def test_all_windows_and_run_dates_share_one_scan(spark, awkward_dir, explain):
    multi_run_plan = RunPlan.open(spark, awkward_dir, RUN_DATE, day(4), day(7))
    assert (
        explain(multi_run_plan.outcome_status).count("account_snapshots.parquet") == 1
    )
    assert explain(multi_run_plan.section_windows).count("activity.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["section_counts", "linked_accounts", "legacy_parity_report", "unlisted_products"],
)
def test_activity_is_scanned_once_with_broadcast_disabled(
    spark, awkward_dir, no_broadcast, name
):
    with measured(spark) as metrics:
        find_jobs()[name](spark, awkward_dir).toArrow()
    assert metrics.scans("customer_id") == 1


def test_backfill_does_not_reshuffle_activity_per_run_date(
    spark, tmp_path, no_broadcast
):
    hits = [hit("u", 60, session_id=str(i), content_id=str(i)) for i in range(5000)]
    rows = [snapshot("u", days_back) for days_back in range(120)]
    catalogue = [article("1", "Law", 60)]
    data_dir = write_inputs(
        tmp_path, activity=hits, account_snapshots=rows, content_catalogue=catalogue
    )
    shuffled = []
    for num_runs in (2, 6):
        with measured(spark) as metrics:
            result = history_backfill(
                spark, data_dir, [day(7 * weeks) for weeks in range(num_runs)]
            )
        assert set(to_sorted_tuples(result, "events_value", "total_articles")) == {
            (5000, 5000)
        }
        shuffled.append(metrics.shuffled_rows())
    # Some growth is expected: each run adds its own threshold rows, replicated per salt value.
    assert shuffled[1] - shuffled[0] < len(hits) / 2


def test_single_window_pushes_down_its_date_range(plan, explain):
    assert "GreaterThanOrEqual(dt,2024-01-22)" in explain(plan.subscribers(ONE_WEEK))
    assert "GreaterThanOrEqual(activity_date,2024-01-22)" in explain(
        plan.overall_usage(ONE_WEEK)
    )


def test_top_articles_applies_partial_limit_before_shuffle(spark, awkward_dir, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(top_articles_by_section(spark, awkward_dir)),
    )


def test_date_partitioned_inputs_are_pruned_and_return_same_rows(
    spark, plan, awkward_dir, tmp_path, explain
):
    for table in SCHEMAS:
        partition_cols = {
            "activity": ["activity_date"],
            "account_snapshots": ["dt"],
        }.get(table, [])
        Inputs(spark, awkward_dir).read(table).write.partitionBy(
            *partition_cols
        ).parquet(f"{tmp_path}/{table}.parquet")
    partitioned_plan = RunPlan.open(spark, str(tmp_path), RUN_DATE)
    assert re.search(
        r"PartitionFilters: .*activity_date#\d+ >= 2023-11-06",
        explain(partitioned_plan.usage_master),
    )
    assert re.search(
        r"PartitionFilters: .*dt#\d+ <= 2024-02-04",
        explain(partitioned_plan.outcome_status),
    )
    assert_same_rows(partitioned_plan.engagement_rollup, plan.engagement_rollup)


def test_large_section_lookup_join_does_not_materialize_activity(
    spark, tmp_path, no_broadcast
):
    hits = [hit("u", 9, content_id=str(i)) for i in range(2000)] + [hit("v", 9)]
    data_dir = write_inputs(
        tmp_path, activity=hits, content_catalogue=[article("1", "Law")]
    )
    with measured(spark) as metrics:
        counts = to_sorted_tuples(
            RunPlan.open(spark, data_dir, RUN_DATE).section_counts,
            "userid",
            "final_section",
            "art_cnt",
        )
    assert counts == [("u", "Law", 1), ("u", "Other", 1999), ("v", "Other", 0)]
    assert metrics.written_rows() < 100


def test_large_section_lookup_join_and_article_count_share_one_shuffle(
    spark, tmp_path, no_broadcast
):
    hits = [hit("u", 9, content_id=str(i)) for i in range(2000)]
    repeat_hits = [
        hit("u", 10, content_id="1"),
        *(hit("u", age, content_id="1", product="Crosswords") for age in (9, 10)),
    ]
    catalogue = [article("1", "Law"), article("1", "World")]
    data_dir = write_inputs(
        tmp_path, activity=hits + repeat_hits, content_catalogue=catalogue
    )
    counts_df = RunPlan.open(spark, data_dir, RUN_DATE).section_counts
    with measured(spark) as metrics:
        assert_same_rows(counts_df, run_sql(load_statement("section_counts"), data_dir))
    # With broadcast disabled, the product lookup join also shuffles the hits.
    assert metrics.shuffled_rows() < 2.5 * len(hits)
