"""Sessionizes each reader's hits into cross-device visits, without relying on session ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.calendar import week_ending
from readerpulse.functions.hits import IS_VIEW
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.timelines import sessionize_intervals
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.scratch import materialized, scratch_folder
from readerpulse.streaming.job import StreamJob
from readerpulse.streaming.replay import replay

# An inactivity gap longer than this starts a new visit.
VISIT_GAP = "30 minutes"

# Hits loaded more than this many days after their activity date go to the late hits table instead.
MAX_DELAY_DAYS = 8


class Visits(StreamJob):
    """Maintains all visits, including open ones, in a table partitioned by end week.

    A hit can only extend or merge visits that end at most ``VISIT_GAP`` before it, so a batch never rewrites
    earlier partitions.
    """

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self._visits = BatchTable(self.spark, f"{folder}/visits", "end_week")
        self.late_hits = BatchTable(self.spark, f"{folder}/late_hits")

    def prepare(self, activity: DataFrame) -> DataFrame:
        hits = listed_hits(activity, self.inputs.product_rules).withColumnRenamed(
            "userid", "customer_id"
        )
        return hits.select(*activity.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_too_late = F.datediff("load_date", "activity_date") > MAX_DELAY_DAYS
        self.late_hits.append(batch_id, batch.where(is_too_late))
        with materialized(
            _aggregate_partial_visits(batch.where(~is_too_late)), "half_hours"
        ) as new_visits:
            cutoff_date = new_visits.selectExpr(
                f"date(min(visit_start) - INTERVAL {VISIT_GAP})"
            ).first()[0]
            affected_weeks = [
                week
                for week in self._visits.splits()
                if cutoff_date and week >= cutoff_date
            ]
            partial_visits = (
                new_visits.unionByName(
                    self._visits.read(affected_weeks).drop("end_week")
                )
                if affected_weeks
                else new_visits
            )
            visits = _merge_partial_visits(partial_visits).withColumn(
                "end_week", week_ending(F.to_date("visit_end"))
            )
            self._visits.replace(batch_id, visits, affected_weeks)

    def result(self) -> DataFrame:
        return self._visits.read().drop("end_week")


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits into a table of visits, each ending after more than 30 minutes of inactivity."""
    return replay(Visits(Inputs(spark, data_dir), scratch_folder(spark, "visits")))


def _aggregate_partial_visits(hits: DataFrame) -> DataFrame:
    """Pre-aggregate hits into partial visits by tumbling window, at most 48 per reader per day.

    Each window is ``VISIT_GAP`` long, so a reader's hits within it always belong to the same visit.
    """
    return (
        hits.groupBy(
            F.col("customer_id").alias("userid"), F.window("hit_time", VISIT_GAP)
        )
        .agg(
            F.expr("min(hit_time) AS visit_start"),
            F.expr("max(hit_time) AS visit_end"),
            F.expr("count(*) AS events"),
            F.expr(f"count_if({IS_VIEW}) AS views"),
        )
        .drop("window")
    )


def _merge_partial_visits(partial_visits: DataFrame) -> DataFrame:
    return (
        sessionize_intervals(
            partial_visits,
            "userid",
            "visit_start",
            "visit_end",
            F.expr(f"INTERVAL {VISIT_GAP}"),
        )
        .groupBy("userid", "run_number")
        .agg(
            F.expr("min(visit_start) AS visit_start"),
            F.expr("max(visit_end) AS visit_end"),
            F.expr("sum(events) AS events"),
            F.expr("sum(views) AS views"),
        )
        .drop("run_number")
    )
