"""Tests for computing section counts across multiple run dates in one backfill."""

import pytest

from readerpulse.operators.periods import RUNS_PER_GROUP
from readerpulse.plans.run_plan import RunPlan
from readerpulse.sql_spec import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import article, day, hit, write_inputs
from tests.work import measured


def test_counts_fan_out_to_runs_only_after_the_last_shuffle(spark, tmp_path):
    hits = [hit(f"u{i}", 60, content_id="1") for i in range(1000)]
    data_dir = write_inputs(
        tmp_path, activity=hits, content_catalogue=[article("1", "Law", 60)]
    )
    shuffled_rows = []
    for num_runs, num_windows in ((2, 2), (6, 8)):
        with measured(spark) as metrics:
            plan = RunPlan.open(
                spark,
                data_dir,
                *(day(7 * weeks_back) for weeks_back in range(num_runs)),
            )
            assert plan.section_windows.toArrow().num_rows == num_windows * len(hits)
        shuffled_rows.append(metrics.shuffled_rows())
    assert shuffled_rows[1] - shuffled_rows[0] < 100


@pytest.mark.parametrize("broadcasts", [True, False])
def test_counts_match_separate_runs_when_runs_exceed_one_bitmask(
    spark, awkward_dir, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    run_dates = [day(2 * i) for i in range(RUNS_PER_GROUP + 2)]
    reference_sql = " UNION ALL ".join(
        f"({load_statement('section_counts', run_date)})" for run_date in run_dates
    )
    assert_same_rows(
        RunPlan.open(spark, awkward_dir, *run_dates).section_counts,
        run_sql(reference_sql, awkward_dir),
    )
