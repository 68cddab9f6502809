"""Tests for the shuffle cost of dashboard aggregations."""

from readerpulse.operators.dashboard import churn_rate_by_pack
from readerpulse.operators.usage import ACTIONS
from readerpulse.plans.run_plan import RunPlan
from readerpulse.sql_spec import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import RUN_DATE, hit, snapshot, write_inputs
from tests.work import measured


def test_pack_churn_rates_do_not_shuffle_a_row_per_subscriber_and_metric(
    spark, tmp_path
):
    users = [f"u{i}" for i in range(300)]
    hits = [hit(user, 9, **dict.fromkeys(ACTIONS.values(), 1)) for user in users]
    snapshots = [snapshot(user, 9) for user in users] + [
        snapshot(user, 3) for user in users[100:]
    ]
    data_dir = write_inputs(tmp_path, activity=hits, account_snapshots=snapshots)
    dashboard_df = RunPlan.open(spark, data_dir, RUN_DATE).stored("dash_metrics")
    with measured(spark) as metrics:
        assert_same_rows(
            churn_rate_by_pack(dashboard_df),
            run_sql(load_statement("churn_rate_by_pack"), data_dir),
        )
    assert metrics.shuffled_rows() < 8 * len(users)
