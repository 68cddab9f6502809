"""Streaming aggregations that stay exact regardless of how late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.calendar import week_ending
from readerpulse.functions.hits import IS_VIEW
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.outcomes import filter_active_snapshots
from readerpulse.operators.sections import content_sections, assign_hit_sections
from readerpulse.operators.usage import USER_WEEK_KEYS
from readerpulse.plans.incremental import WeeklyUsageTable
from readerpulse.plans.summary_table import AdditiveSummary
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.scratch import scratch_folder
from readerpulse.streaming.job import StreamJob
from readerpulse.streaming.replay import replay


class WeeklyUsage(StreamJob):
    """Aggregates weekly usage per reader across all products."""

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self._table = WeeklyUsageTable(self.spark, folder, by_product=False)

    def prepare(self, activity: DataFrame) -> DataFrame:
        return self._table.measures(listed_hits(activity, self.inputs.product_rules))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id, batch)

    def result(self) -> DataFrame:
        metric_columns = [
            "active_days",
            "weekend",
            "events",
            "sessions",
            "views",
            "dwell_mins",
        ]
        return self._table.read().select(
            *USER_WEEK_KEYS, "last_active", *metric_columns
        )


class SectionReadership(StreamJob):
    """Counts views, distinct readers and distinct articles per day and section, using a lookup snapshotted at setup."""

    _DAY = ("period_active", "activity_date")
    _DAY_SECTION = (*_DAY, "final_section")

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self._lookup = self.fixed_table(
            "lookup", content_sections(inputs.catalogue, inputs.tablet_articles)
        )
        self._table = AdditiveSummary(
            self.spark,
            folder,
            [*self._DAY, "member"],
            self._summarize,
            self._DAY_SECTION,
        )

    def prepare(self, activity: DataFrame) -> DataFrame:
        views = listed_hits(activity, self.inputs.product_rules).where(IS_VIEW)
        return views.select(*self._DAY, "userid", "content_id", "forced_section")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Separate grouping sets for readers and articles produce far fewer rows than grouping by both.
        reader_keys = [*self._DAY_SECTION, "userid"]
        article_keys = [*self._DAY_SECTION, "content_id"]
        section_hits = assign_hit_sections(batch, self._lookup, raw_hits=batch)
        grouped = section_hits.groupingSets(
            [reader_keys, article_keys], *reader_keys, "content_id"
        )
        partial_aggs = grouped.agg(F.sum("hits").alias("views"))
        self._table.merge(
            batch_id,
            partial_aggs.withColumn("member", F.coalesce("userid", "content_id")),
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("period_active")

    def _summarize(self, partial_aggs: DataFrame) -> DataFrame:
        return (
            partial_aggs.groupBy(*self._DAY_SECTION, "userid", "content_id")
            .agg(F.sum("views").alias("views"))
            .groupBy(*self._DAY_SECTION)
            .agg(
                F.expr("sum(if(userid IS NULL, 0, views)) AS views"),
                F.expr("count(userid) AS readers"),
                F.expr("count(content_id) AS articles"),
            )
        )


class SubscriberUsage(StreamJob):
    """Computes the share of paying subscribers with activity, per day and pack type, from hits and snapshots.

    The two streams are unioned and grouped by subscriber and day rather than joined, so arrival order does not
    matter and multiple contracts cannot fan out a hit.
    """

    feeds = ("activity", "account_snapshots")
    _DAY = ("period_active", "dt")

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        subscriber_day_keys = [*self._DAY, "userid"]
        self._table = AdditiveSummary(
            self.spark,
            folder,
            subscriber_day_keys,
            self._summarize,
            [*self._DAY, "mpc_type"],
        )

    def prepare(self, activity: DataFrame, snapshots: DataFrame) -> DataFrame:
        hits = listed_hits(activity, self.inputs.product_rules)
        usage = hits.selectExpr(
            "userid", "activity_date AS dt", "string(NULL) AS mpc_type", "1 AS hits"
        )
        subscribers = filter_active_snapshots(snapshots).selectExpr(
            "userid", "dt", "print_or_digi_flag AS mpc_type", "0 AS hits"
        )
        return usage.unionByName(subscribers).withColumn(
            "period_active", week_ending("dt")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggs = batch.groupBy(*self._DAY, "userid", "mpc_type").agg(
            F.sum("hits").alias("hits")
        )
        self._table.merge(batch_id, partial_aggs)

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .drop("period_active")
            .withColumn("reach", F.expr("readers / subscribers"))
        )

    def _summarize(self, partial_aggs: DataFrame) -> DataFrame:
        return (
            partial_aggs.groupBy(*self._DAY, "userid")
            .agg(F.max("mpc_type").alias("mpc_type"), F.sum("hits").alias("hits"))
            .where("mpc_type IS NOT NULL")
            .groupBy(*self._DAY, "mpc_type")
            .agg(
                F.expr("count(*) AS subscribers"),
                F.expr("count_if(hits > 0) AS readers"),
                F.expr("sum(hits) AS hits"),
            )
        )


def stream_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits into a table of each reader's weekly usage."""
    return replay(
        WeeklyUsage(Inputs(spark, data_dir), scratch_folder(spark, "weekly_usage"))
    )


def stream_section_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits into a table of daily views, readers and articles per section."""
    return replay(
        SectionReadership(
            Inputs(spark, data_dir), scratch_folder(spark, "section_readership")
        )
    )


def stream_subscriber_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits and account snapshots into a table of the daily reach among paying subscribers."""
    return replay(
        SubscriberUsage(
            Inputs(spark, data_dir), scratch_folder(spark, "subscriber_usage")
        )
    )
