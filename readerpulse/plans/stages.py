"""Jobs that build a single weekly run table directly from the inputs.

Jobs that accept ``output_dir`` publish their table there, or to scratch storage if it is omitted, and return the
stored copy. The four dashboard views reuse the run's ``dash_metrics`` if it has been published.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerpulse.config import DEFAULT_RUN_DATE
from readerpulse.operators import metrics, outcomes, sections
from readerpulse.plans.publishing import publish
from readerpulse.plans.run_plan import OverallRunPlan, RunPlan
from readerpulse.plans.tables import DASHBOARD_VIEWS
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.warehouse import Warehouse


def audience_activity(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return signed-in hits on listed products in the run's twelve weeks, tagged with week and device."""
    return RunPlan.open(spark, data_dir, run_date).audience.select(
        "hit_id",
        "userid",
        "activity_date",
        "product",
        "device",
        "device_type",
        "period_active",
        "roll_cont_weeks",
        "is_weekend",
    )


def usage_master(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each reader's weekly usage and dwell time, per product and across all products."""
    return _publish("usage_master", spark, data_dir, run_date, output_dir)


def window_usage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each reader's usage per product over the trailing 1, 2, 4 and 12 weeks."""
    return _publish("window_usage", spark, data_dir, run_date, output_dir)


def metrics_unpivoted(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Unpivot windowed usage to one row per positive metric, for tools that set their own thresholds."""
    return metrics.unpivot_positive_metrics(
        RunPlan.open(spark, data_dir, run_date).window_usage
    )


def metric_thresholds(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the exact thresholds between the Low, Medium and High bins per window, product and metric."""
    return RunPlan.open(spark, data_dir, run_date).metric_thresholds


def metrics_binned(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each reader's positive metrics binned as Low, Medium or High, per window and product."""
    return _publish("metrics_binned", spark, data_dir, run_date, output_dir)


def metrics_wide(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one row per reader, window and product, with the value and bin of all fifteen metrics."""
    return _publish("metrics_wide", spark, data_dir, run_date, output_dir)


def eligible_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of paid contracts, with unparseable start dates set to null."""
    return outcomes.filter_eligible_snapshots(Inputs(spark, data_dir).snapshots)


def outcome_status(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each window's subscribers, with pack, tenure and whether they churned in the following week."""
    return _publish("outcome_status", spark, data_dir, run_date, output_dir)


def engagement_rollup(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish subscribers' binned metrics, pack, tenure and churn label to the engagement history table."""
    return _publish("engagement_rollup", spark, data_dir, run_date, output_dir)


def content_sections(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the lookup from article to standard section, built from the web catalogue and tablet editions."""
    return _publish("content_sections", spark, data_dir, run_date, output_dir)


def section_counts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the number of distinct articles opened per reader, week and section."""
    return _publish("section_counts", spark, data_dir, run_date, output_dir)


def section_weeks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per reader and week, with an article count for each of the 28 sections."""
    counts = RunPlan.open(spark, data_dir, run_date).section_counts
    return sections.pivot_sections(
        counts, ["userid", "period_current", "period_active", "roll_cont_weeks"]
    )


def section_windows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one row per reader and window, with an article count for each of the 28 sections."""
    return _publish("section_windows", spark, data_dir, run_date, output_dir)


def section_rollup(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish subscribers' all-product engagement and section counts to the section history table."""
    return _publish("section_rollup", spark, data_dir, run_date, output_dir)


def dash_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard table of binned metrics for all subscribers, including those with no usage."""
    return _publish("dash_metrics", spark, data_dir, run_date, output_dir)


def dash_product_view(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish metric means and user and non-user counts by product and bin to the view's history table."""
    return _sort_for_display(
        _publish("dash_product_view", spark, data_dir, run_date, output_dir)
    )


def dash_pack_view(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish metric means and user and non-user counts by pack and bin to the view's history table."""
    return _sort_for_display(
        _publish("dash_pack_view", spark, data_dir, run_date, output_dir)
    )


def churn_rate_by_pack(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the churn rate per engagement bin and digital pack type to the view's history table."""
    return _publish("churn_rate_by_pack", spark, data_dir, run_date, output_dir)


def churn_rate_by_product(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish digital subscribers' churn rate per engagement bin and product to the view's history table."""
    return _publish("churn_rate_by_product", spark, data_dir, run_date, output_dir)


def _publish(
    table: str,
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    output_dir: str | None,
) -> DataFrame:
    if table in DASHBOARD_VIEWS:
        plan = RunPlan.open(spark, data_dir, run_date, published_dir=output_dir)
    else:
        plan = (OverallRunPlan if table == "section_rollup" else RunPlan)(
            Inputs(spark, data_dir), run_date
        )
    if output_dir and not plan.has_stored("dash_metrics"):
        plan.inputs.check()
    return publish(plan, Warehouse(spark, output_dir), table)


def _sort_for_display(view: DataFrame) -> DataFrame:
    return view.orderBy(*(name for name in view.columns if name != "value"))
