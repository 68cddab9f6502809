"""Label subscriber-weeks as churned or retained as daily account shards arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import WEEK
from readerpulse.operators.outcomes import pack_weeks, subscriber_weeks
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.scratch import scratch_folder
from readerpulse.streaming.job import StreamJob, advance_event_time
from readerpulse.streaming.replay import replay


class ChurnLabels(StreamJob):
    """Labels a week once event time reaches the end of the next week, and relabels it if either gets a late shard."""

    feeds = ("account_snapshots",)

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self._active_weeks = BatchTable(
            self.spark, f"{folder}/active_weeks", "period_active"
        )
        self._labels = BatchTable(self.spark, f"{folder}/labels", "period_active")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        # Keep unpaid and inactive contracts, because their rows still advance event time.
        return snapshots_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = advance_event_time(
            self._labels.clock, batch_df.agg(F.max("dt")).first()[0]
        )
        self._active_weeks.append(batch_id, pack_weeks(batch_df))
        changed = set(self._active_weeks.splits(after_batch=self._labels.last_batch))
        up_to_date = {
            week
            for week in self._labels.splits()
            if changed.isdisjoint((week, week + WEEK))
        }
        pending = [
            week
            for week in self._active_weeks.splits()
            if week + WEEK <= event_time and week not in up_to_date
        ]
        self._labels.replace(batch_id, self._label(pending), pending, event_time)

    def result(self) -> DataFrame:
        return self._labels.read()

    def _label(self, weeks: Sequence[date]) -> DataFrame:
        next_active_week = F.lead("period_active").over(
            Window.partitionBy("userid").orderBy("period_active")
        )
        is_retained = F.datediff(next_active_week, "period_active").eqNullSafe(
            WEEK.days
        )
        return (
            subscriber_weeks(
                self._active_weeks.read({*weeks, *(week + WEEK for week in weeks)})
            )
            .withColumnsRenamed({"mpc": "mpc_current", "mpc_type": "mpc_type_current"})
            .withColumn("outcome_churn", (~is_retained).cast("long"))
            .where(F.col("period_active").isin(list(weeks)))
        )


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all account snapshots into a table that labels each subscriber-week as churned or retained."""
    return replay(
        ChurnLabels(Inputs(spark, data_dir), scratch_folder(spark, "churn_labels"))
    )
