"""Incremental aggregates that stay exact with late or out-of-order batches. Update cost scales with the batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.operators.joins import broadcast_if_small, prefilter
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.scratch import materialized, scratch_tables

# A week is fully recomputed when new rows make up at least this fraction of its partial aggregates.
REWRITE_THRESHOLD = 0.2


class _Summary(ABC):
    """Stores each batch's partial aggregates and recomputes the summary only for the affected keys.

    Both tables are partitioned by week (``period_active``), so a batch reads only the partitions it has rows
    for. Unlike streaming state, old partitions cost nothing until late data arrives for them, so no watermark
    is needed to evict them.

    ``scope`` lists the key columns that group the partials. They must be non-null and include ``period_active``.
    ``summarize`` aggregates all partials for a set of keys into summary rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scope: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._partials = BatchTable(spark, f"{folder}/partials", "period_active")
        self._summary = BatchTable(spark, f"{folder}/summary", "period_active")
        self._scope = scope
        self._summarize = summarize

    @property
    def last_batch(self) -> int:
        """The ID of the latest ingested batch."""
        return self._partials.last_batch

    @property
    def clock(self) -> date | None:
        """The date recorded with the latest batch."""
        return self._partials.clock

    def merge(
        self, batch_id: int, partials: DataFrame, clock: date | None = None
    ) -> None:
        """Merge one batch idempotently. Replaying a batch ID only completes any unfinished work."""
        self._partials.append(
            batch_id,
            partials.withColumn("version", F.lit(batch_id).cast("long")),
            clock,
        )
        last_summarized = self._summary.last_batch
        if not self._summary.exists():
            self._summary.append(
                self.last_batch, self._versioned(self._summarize(self._partials.read()))
            )
        elif last_summarized < self.last_batch:
            weeks = self._partials.splits(last_summarized)
            self._refresh(
                weeks,
                self._partials.read(weeks, last_summarized).where(
                    F.col("version") > last_summarized
                ),
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the summary of all batches merged so far."""

    @abstractmethod
    def _refresh(self, weeks: list[date], new_partials: DataFrame) -> None:
        """Commit the summary updates for ``new_partials``, whose rows fall within ``weeks``."""

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("version", F.lit(self.last_batch).cast("long"))


class SummaryTable(_Summary):
    """A merge-on-read summary keyed by ``scope``. Small updates append row versions without rewriting the week."""

    def read(self) -> DataFrame:
        delta_weeks = [
            week
            for week, batch_count in self._summary.batch_counts().items()
            if batch_count > 1
        ]
        compacted = self._summary.read(set(self._summary.splits()) - set(delta_weeks))
        deltas = self._summary.read(layers=slice(1, None))
        updated_keys = broadcast_if_small(deltas.select(*self._scope))
        unchanged = self._summary.read(delta_weeks, layers=slice(1)).join(
            updated_keys, list(self._scope), "left_anti"
        )
        max_version = F.max("version").over(Window.partitionBy(*self._scope))
        latest_deltas = (
            deltas.withColumn("newest", max_version)
            .where("version = newest")
            .drop("newest")
        )
        return (
            compacted.unionByName(unchanged).unionByName(latest_deltas).drop("version")
        )

    def _refresh(self, weeks: list[date], new_partials: DataFrame) -> None:
        is_new = (F.col("version") > self._summary.last_batch).cast("int")
        ratios = (
            self._partials.read(weeks)
            .groupBy("period_active")
            .agg(F.avg(is_new))
            .collect()
        )
        to_rewrite = {
            week for week, ratio in ratios if ratio >= REWRITE_THRESHOLD
        } | set(self._summary.crowded_splits())
        to_upsert = list(set(weeks) - to_rewrite)
        keys = (
            new_partials.where(F.col("period_active").isin(to_upsert))
            .select(*self._scope)
            .distinct()
        )
        with materialized(keys, "scopes") as updated_keys:
            partials = self._partials.read(to_rewrite).union(
                prefilter(
                    self._partials.read(to_upsert), updated_keys, self._scope
                ).select(*new_partials.columns)
            )
            self._summary.replace(
                self.last_batch, self._versioned(self._summarize(partials)), to_rewrite
            )


class AdditiveSummary(_Summary):
    """A summary per ``group`` whose other columns are additive across ``scope`` keys. Batches store only deltas.

    The last column of ``scope`` identifies an entity, such as a reader. The preceding columns identify a day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scope: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        group: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, scope, summarize)
        self._group = group

    def read(self) -> DataFrame:
        return self._added_up(self._summary.read().drop("version"))

    def _refresh(self, weeks: list[date], new_partials: DataFrame) -> None:
        existing = self._partials.read(weeks).where(
            F.col("version") <= self._summary.last_batch
        )
        seen_days = F.broadcast(existing.select(*self._scope[:-1]).distinct())
        with scratch_tables() as store:
            late_keys = store(
                new_partials.join(seen_days, seen_days.columns)
                .select(*self._scope)
                .distinct(),
                "scopes",
            )
            affected_partials = store(
                prefilter(existing, late_keys, self._scope), "partials"
            )
            prior = self._summarize(affected_partials)
            retractions = prior.withColumns(
                {
                    name: -F.col(name)
                    for name in prior.columns
                    if name not in self._group
                }
            )
            deltas = self._added_up(
                self._summarize(affected_partials.unionByName(new_partials)).union(
                    retractions
                )
            )
            self._summary.append(self.last_batch, self._versioned(deltas))

    def _added_up(self, deltas: DataFrame) -> DataFrame:
        measure_cols = [name for name in deltas.columns if name not in self._group]
        totals = deltas.groupBy(*self._group).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in measure_cols))
