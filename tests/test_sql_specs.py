"""Tests that every job with a SQL spec returns the same rows as that spec."""

from datetime import date

import pytest

from readerpulse.jobs import find_jobs
from readerpulse.sql_spec import load_statement, statement_names
from tests.compare import assert_same_rows, run_sql

JOBS = find_jobs()
JOBS_WITH_SQL_SPEC = sorted(set(JOBS) & set(statement_names()))
SORTED_VIEWS = ("dash_product_view", "dash_pack_view")

# Together, these jobs cover every code path that depends on lookup table size.
SIZE_DEPENDENT = (
    "section_rollup",
    "dash_metrics",
    "top_articles_by_section",
    "usage_master_incremental",
    "abnormal_accounts",
    "linked_accounts",
    "section_inference",
)

# Jobs whose control flow depends on the input data.
DATA_DEPENDENT = (
    "engagement_run",
    "account_shard_load",
    "usage_master_incremental",
    "subscriber_state_upsert",
    "linked_accounts",
    "churn_risk_by_state",
    *(name for name in JOBS_WITH_SQL_SPEC if name.startswith("stream_")),
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(load_statement(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        JOBS[name](spark, awkward_dir), expected, ordered=name in SORTED_VIEWS
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_job_matches_sql_spec_with_broadcast_disabled(
    spark, awkward_dir, no_broadcast, name
):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


@pytest.mark.parametrize("name", DATA_DEPENDENT)
def test_job_matches_sql_spec_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_sql(load_statement(name), empty_dir)
    )


def test_supports_non_monday_run_date(spark, sample_dir):
    thursday = date(2024, 1, 18)
    expected = run_sql(load_statement("section_rollup", thursday), sample_dir)
    assert_same_rows(JOBS["section_rollup"](spark, sample_dir, thursday), expected)
