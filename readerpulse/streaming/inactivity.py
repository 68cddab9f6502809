"""Raise an alert when a reader is inactive for two weeks, and close it when they return."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.functions.calendar import week_ending
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.timelines import sessionize_intervals
from readerpulse.operators.usage import USER_WEEK_KEYS
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.scratch import scratch_folder
from readerpulse.streaming.job import StreamJob, advance_event_time
from readerpulse.streaming.replay import replay

INACTIVITY_DAYS = 14

# Sentinel partition value for readers who have not returned.
_OPEN_END_DATE = date(9999, 12, 31)


class InactivityAlerts(StreamJob):
    """Sessionizes each reader's activity into intervals and raises an alert for each interval that times out.

    Event time is the latest ``activity_date`` across all readers, so other readers' hits trigger an inactive
    reader's alert. Both tables are partitioned by the week the reader returned. A hit cannot change an inactivity
    gap that ended before it, so a batch only rewrites partitions from its earliest date onward.
    """

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self._stretches = BatchTable(self.spark, f"{folder}/stretches", "return_week")
        self._alerts = BatchTable(self.spark, f"{folder}/alerts", "return_week")

    def prepare(self, activity_df: DataFrame) -> DataFrame:
        return listed_hits(activity_df, self.inputs.product_rules).select(
            *USER_WEEK_KEYS, "activity_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch_df.agg(
            F.min("activity_date"), F.max("activity_date")
        ).first()
        event_time = advance_event_time(self._alerts.clock, max_date)

        def get_affected_partitions(table: BatchTable) -> list[date]:
            return [
                week for week in table.splits() if week >= (min_date or _OPEN_END_DATE)
            ]

        intervals_df = batch_df.groupBy(*USER_WEEK_KEYS).agg(
            F.min("activity_date").alias("first_active"),
            F.max("activity_date").alias("last_active"),
        )
        if weeks := get_affected_partitions(self._stretches):
            intervals_df = intervals_df.unionByName(
                self._stretches.read(weeks), allowMissingColumns=True
            )
        self._stretches.replace(batch_id, _stretches(intervals_df), weeks)

        alerts_df = (
            self._stretches.read(get_affected_partitions(self._stretches))
            .withColumn("alert_date", F.date_add("last_active", INACTIVITY_DAYS))
            .where(F.col("alert_date") <= event_time)
            .select("userid", "last_active", "alert_date", "returned_on", "return_week")
        )
        self._alerts.replace(
            batch_id, alerts_df, get_affected_partitions(self._alerts), event_time
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("return_week")


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits into a table of two-week inactivity alerts, each with the reader's return date, if any."""
    return replay(
        InactivityAlerts(
            Inputs(spark, data_dir), scratch_folder(spark, "inactivity_alerts")
        )
    )


def _stretches(intervals_df: DataFrame) -> DataFrame:
    next_start = F.lead("first_active").over(
        Window.partitionBy("userid").orderBy("run_number")
    )
    return (
        sessionize_intervals(
            intervals_df, "userid", "first_active", "last_active", INACTIVITY_DAYS
        )
        .groupBy("userid", "run_number")
        .agg(
            F.min("first_active").alias("first_active"),
            F.max("last_active").alias("last_active"),
        )
        .withColumn("returned_on", next_start)
        .withColumn(
            "return_week", F.coalesce(week_ending("returned_on"), F.lit(_OPEN_END_DATE))
        )
        .drop("run_number")
    )
