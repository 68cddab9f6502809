"""Tests for the cost of computing erasure audit counts."""

from readerpulse.config import WEEK
from readerpulse.plans.erasure import erase_readers
from readerpulse.storage.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.tables import RUN_DATE
from tests.work import measured


def test_erasure_counts_retained_readers_once_and_reports_emptied_and_unchanged_runs(
    spark, tmp_path
):
    emptied_date = RUN_DATE - 2 * WEEK
    unchanged_date = RUN_DATE - WEEK
    period_expr = f"CASE id WHEN 0 THEN '{emptied_date}' WHEN 1 THEN '{unchanged_date}' ELSE '{RUN_DATE}' END AS period_current"
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(2000).selectExpr("string(id) AS userid", period_expr)
    warehouse.replace_runs(
        "section_rollup", df, [emptied_date, unchanged_date, RUN_DATE]
    )
    with measured(spark) as metrics:
        counts_df = erase_readers(
            warehouse, spark.sql("SELECT explode(array('0', '2')) AS userid")
        )
    expected = [
        (emptied_date, 1, 1, 0, 0),
        (unchanged_date, 0, 0, 1, 1),
        (RUN_DATE, 1, 1, 1997, 1997),
    ]
    assert to_sorted_tuples(counts_df.drop("table_name")) == expected
    assert metrics.shuffled_rows() < 2100
    plans = [event.get("physicalPlanDescription", "") for event in metrics.events]
    count_plans = [
        plan
        for plan in plans
        if "readerpulse-erased" in plan and "readerpulse-removed" in plan
    ]
    assert count_plans and all("LeftSemi" in plan for plan in count_plans)
