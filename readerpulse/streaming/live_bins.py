"""Bins reader metrics for the current week using the thresholds from the last weekly run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, METRICS, ONE_WEEK, USAGE_DAYS
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.metrics import (
    metric_thresholds,
    unpivot_positive_metrics,
    unpivot_metrics,
    with_bins,
)
from readerpulse.operators.usage import (
    USER_WEEK_KEYS,
    combine_measures,
    hit_measures,
    with_weekly_counts,
)
from readerpulse.plans.run_plan import RunPlan
from readerpulse.plans.summary_table import SummaryTable
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.scratch import scratch_folder
from readerpulse.streaming.job import StreamJob
from readerpulse.streaming.replay import replay
from readerpulse.tuning import scale_parallelism

LIVE_METRICS = [
    m for m in METRICS if m.name in ("Active Days", "Events", "Views", "Dwell_time")
]


class LiveBins(StreamJob):
    """Maintains each reader's running totals and bins for the weeks after a run's windows.

    Totals are partitioned by week, so a past week is only reprocessed when it receives a late hit.
    """

    def __init__(
        self, inputs: Inputs, folder: str, run_date: date = DEFAULT_RUN_DATE
    ) -> None:
        super().__init__(inputs, folder)
        self._last_usage_day = USAGE_DAYS.last_day(run_date)
        last_week_usage = RunPlan(inputs, run_date).overall_usage(ONE_WEEK)
        with scale_parallelism(inputs, "activity"):
            self._thresholds = self.fixed_table(
                "thresholds",
                metric_thresholds(
                    unpivot_positive_metrics(last_week_usage, LIVE_METRICS)
                ),
            )
        self._bins = SummaryTable(
            self.spark, f"{folder}/bins", USER_WEEK_KEYS, self._binned
        )

    def prepare(self, activity: DataFrame) -> DataFrame:
        hits = listed_hits(activity, self.inputs.product_rules).where(
            F.col("activity_date") > self._last_usage_day
        )
        return hit_measures(hits, USER_WEEK_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._bins.merge(batch_id, combine_measures(batch, USER_WEEK_KEYS))

    def result(self) -> DataFrame:
        return self._bins.read()

    def _binned(self, partial_aggs: DataFrame) -> DataFrame:
        totals = with_weekly_counts(combine_measures(partial_aggs, USER_WEEK_KEYS))
        metric_values = unpivot_metrics(totals, USER_WEEK_KEYS, LIVE_METRICS).where(
            "metric_value > 0"
        )
        return with_bins(metric_values, self._thresholds, peers=()).select(
            *metric_values.columns, "metric_value_bin"
        )


def stream_live_bins(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stream the hits after a run's windows into a table of running metric values and bins per reader."""
    return replay(
        LiveBins(Inputs(spark, data_dir), scratch_folder(spark, "live_bins"), run_date)
    )
