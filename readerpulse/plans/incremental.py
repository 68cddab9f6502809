"""Tables that are updated incrementally with each load instead of being fully rebuilt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, WEEK
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.outcomes import filter_eligible_snapshots
from readerpulse.operators.usage import (
    USER_WEEK_KEYS,
    combine_measures,
    hit_measures,
    aggregate_weekly_totals,
)
from readerpulse.plans.summary_table import SummaryTable
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.warehouse import Warehouse

DEFAULT_LOAD_CUTOFFS = (
    DEFAULT_RUN_DATE - 2 * WEEK,
    DEFAULT_RUN_DATE - WEEK,
    DEFAULT_RUN_DATE,
)

_INITIAL_WATERMARK = date(1970, 1, 1)


class WeeklyUsageTable:
    """Each reader's weekly usage, across all products and optionally per product.

    Partial aggregates are stored per session and in seconds, so a session that spans two loads is counted
    once and minutes are only rounded on the weekly total.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by_product: bool = True
    ) -> None:
        self._keys = [
            *USER_WEEK_KEYS,
            "session_id",
            *(["product"] if by_product else []),
        ]
        self._by_product = by_product
        self._table = SummaryTable(spark, folder, USER_WEEK_KEYS, self._totals)

    def measures(self, hits: DataFrame) -> DataFrame:
        """Select the table's keys and measures for each listed hit."""
        return hit_measures(hits, self._keys)

    def merge(self, batch_id: int, measures: DataFrame) -> None:
        """Merge one batch of :meth:`measures`, updating every affected reader-week."""
        partials = combine_measures(measures, self._keys).withColumn(
            "provisional", F.lit(False)
        )
        self._table.merge(batch_id, partials)

    def merge_loads(self, hits: DataFrame, through: date) -> None:
        """Merge the hits loaded between the current watermark and ``through``, inclusive.

        More hits may still be loaded on ``through``, so that day's rows are marked provisional. The next call
        reprocesses the day and supersedes them.
        """
        watermark = self._table.clock or date.min
        if through >= watermark:
            new_hits = hits.where(
                f"load_date BETWEEN DATE '{watermark}' AND DATE '{through}'"
            )
            keys = [*self._keys, "provisional"]
            measures = hit_measures(
                new_hits.withColumn("provisional", F.col("load_date") == through), keys
            )
            self._table.merge(
                self._table.last_batch + 1,
                combine_measures(measures, keys),
                clock=through,
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _totals(self, partials: DataFrame) -> DataFrame:
        valid_partials = partials.where(
            f"NOT provisional OR version = {self._table.last_batch}"
        )
        return aggregate_weekly_totals(valid_partials, USER_WEEK_KEYS, self._by_product)


class SubscriberStateTable:
    """Each subscriber's latest contract, and their first and last active dates.

    Merges use only min and max aggregates, so they are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BatchTable(spark, folder)

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert a batch of raw account snapshots."""
        contracts = filter_eligible_snapshots(snapshots).groupBy(
            "userid", "is_active", "mpc", "print_or_digi_flag"
        )
        candidates = contracts.agg(
            F.expr("max(dt) AS last_dt"),
            F.expr("if(is_active, min(dt), NULL) AS first_active"),
            F.expr("if(is_active, max(dt), NULL) AS last_active"),
        )
        if self._table.exists():
            candidates = candidates.unionByName(self.read())
        merged = candidates.groupBy("userid").agg(
            F.expr(
                "max(struct(last_dt, is_active, mpc, print_or_digi_flag)) AS latest"
            ),
            F.expr("min(first_active) AS first_active"),
            F.expr("max(last_active) AS last_active"),
        )
        state = merged.select("userid", "latest.*", "first_active", "last_active")
        self._table.replace(self._table.last_batch + 1, state)

    def read(self) -> DataFrame:
        return self._table.read()


def usage_master_incremental(
    spark: SparkSession,
    data_dir: str,
    load_cutoffs: Sequence[date] = DEFAULT_LOAD_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the hits loaded since the last run into the weekly usage table, in batches that end at the cutoffs."""
    inputs = Inputs(spark, data_dir)
    hits = listed_hits(inputs.activity, inputs.product_rules)
    table = WeeklyUsageTable(spark, Warehouse(spark, output_dir).path("weekly_usage"))
    max_load_date = (
        inputs.activity.agg(F.max("load_date")).first()[0] or _INITIAL_WATERMARK
    )
    for load_date in sorted(
        {min(cutoff, max_load_date) for cutoff in [*load_cutoffs, max_load_date]}
    ):
        table.merge_loads(hits, through=load_date)
    count_cols = [
        "active_days",
        "weekend",
        "events",
        "sessions",
        "views",
        "shares",
        "dwell_mins",
    ]
    return table.read().select(*USER_WEEK_KEYS, "product", "last_active", *count_cols)


def subscriber_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the account snapshots, in monthly batches, into a table of each subscriber's latest state."""
    snapshots = Inputs(spark, data_dir).snapshots
    table = SubscriberStateTable(
        spark, Warehouse(spark, output_dir).path("subscriber_state")
    )
    month_ranges = (
        snapshots.select(F.trunc("dt", "month"), F.last_day("dt")).distinct().collect()
    )
    batches = [
        snapshots.where(F.col("dt").between(*month_range))
        for month_range in sorted(month_ranges)
    ]
    for batch in batches or [snapshots]:
        table.merge(batch)
    return table.read()
