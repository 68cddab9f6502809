"""Exactly-once ingestion of the hit stream into clean and quarantine tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.calendar import sunday_of, week_ending
from readerpulse.operators.audience import flag_listed_products
from readerpulse.operators.joins import prefilter
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.storage.batch_table import BatchTable
from readerpulse.storage.scratch import scratch_folder, scratch_tables
from readerpulse.streaming.job import StreamJob
from readerpulse.streaming.replay import replay

# Rows that match on all of these columns are duplicates of the same hit.
_DEDUP_COLUMNS = [name for name in SCHEMAS["activity"].names if name != "load_date"]
_CANDIDATE_JOIN_KEYS = ["day_and_id"]
_IS_LATE = "datediff(load_date, activity_date) > 1"


class ActivityIngest(StreamJob):
    """Deduplicates and stores hits, keeping the load date of the first delivery.

    Duplicates can arrive arbitrarily late, so each batch is checked against the stored partitions for its
    activity dates rather than against streaming state. A hit stays in the table it was first written to, even if
    the product list has changed by the time a duplicate arrives.

    Only hits that arrive late, or share a date and id with another hit, are shuffled and compared in full. All other
    clean hits are written without a shuffle.
    """

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs, folder)
        self.clean = BatchTable(
            self.spark, f"{folder}/clean", "activity_date", clustered=True
        )
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", "period_active"
        )

    def prepare(self, activity: DataFrame) -> DataFrame:
        return activity

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hits, stored_hits = _with_hash_key(batch), None
        keys = hits.selectExpr(*_CANDIDATE_JOIN_KEYS, f"{_IS_LATE} AS is_late")
        with scratch_tables() as materialize:
            if self.quarantine.exists():
                # A hit can only duplicate a stored hit with the same date and id, so check existing partitions only.
                day = F.col("activity_date")
                is_stored_day = day.isin(self.clean.splits()) | week_ending(day).isin(
                    self.quarantine.splits()
                )
                late_keys = materialize(
                    hits.where(is_stored_day)
                    .select(day, *_CANDIDATE_JOIN_KEYS)
                    .distinct(),
                    "late_ids",
                )
                stored_hits = _with_hash_key(
                    self._stored(
                        {
                            row.activity_date
                            for row in late_keys.select(day).distinct().collect()
                        }
                    )
                )
                keys = keys.unionByName(
                    prefilter(
                        stored_hits.select(*_CANDIDATE_JOIN_KEYS),
                        late_keys,
                        _CANDIDATE_JOIN_KEYS,
                    ),
                    allowMissingColumns=True,
                )
            flagged_keys = keys.groupBy(*_CANDIDATE_JOIN_KEYS).agg(
                F.expr("count(*) > 1 OR bool_or(is_late) AS is_suspect")
            )
            self._store(
                batch_id,
                hits,
                stored_hits,
                materialize(
                    flagged_keys.where("is_suspect").select(*_CANDIDATE_JOIN_KEYS),
                    "suspects",
                ),
            )

    def result(self) -> DataFrame:
        """Count stored hits, late hits and distinct readers per day and destination."""
        return (
            self._stored()
            .groupBy("activity_date", "destination")
            .agg(
                F.expr("count(*) AS hits"),
                F.expr(f"count_if({_IS_LATE}) AS late_hits"),
                F.expr("count(DISTINCT customer_id) AS users"),
            )
        )

    def _stored(self, days: Collection[date] | None = None) -> DataFrame:
        weeks = None if days is None else set(map(sunday_of, days))
        clean = self.clean.read(days).withColumn("destination", F.lit("clean"))
        quarantined = self.quarantine.read(weeks).withColumn(
            "destination", F.lit("quarantine")
        )
        return clean.unionByName(quarantined.drop("period_active"))

    def _store(
        self,
        batch_id: int,
        hits: DataFrame,
        stored_hits: DataFrame | None,
        candidate_keys: DataFrame,
    ) -> None:
        """Append new hits, deduplicating candidates within the batch and against stored hits in one aggregation.

        Stored hits are reclassified with the current product list, so they match their duplicates from either table.
        """
        columns = SCHEMAS["activity"].names
        all_hits = hits.withColumn("is_stored", F.lit(False))
        if stored_hits is not None:
            all_hits = all_hits.unionByName(
                stored_hits.drop("destination").withColumn("is_stored", F.lit(True))
            )
        deduplicated_hits = (
            self._with_is_clean(
                prefilter(all_hits, candidate_keys, _CANDIDATE_JOIN_KEYS)
            )
            .groupBy("is_clean", *_DEDUP_COLUMNS)
            .agg(
                F.expr("min(load_date) AS load_date"),
                F.expr("bool_or(is_stored) AS is_stored"),
            )
            .where("NOT is_stored")
        )
        unique_hits = self._with_is_clean(
            prefilter(hits, candidate_keys, _CANDIDATE_JOIN_KEYS, "left_anti")
        )

        def select_new_hits(condition: str) -> DataFrame:
            rebalanced = (
                deduplicated_hits.where(condition)
                .select(*columns)
                .hint("rebalance", "activity_date")
            )
            return unique_hits.where(condition).select(*columns).union(rebalanced)

        self.clean.append(batch_id, select_new_hits("is_clean"))
        self.quarantine.append(
            batch_id,
            select_new_hits("NOT is_clean").withColumn(
                "period_active", week_ending("activity_date")
            ),
        )

    def _with_is_clean(self, hits: DataFrame) -> DataFrame:
        flagged_hits = flag_listed_products(
            hits, self.inputs.product_rules, F.lower("product"), "is_listed"
        )
        return flagged_hits.withColumn(
            "is_clean", F.expr("is_listed AND customer_id IS NOT NULL")
        )


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits into deduplicated clean and quarantine tables, and return daily counts."""
    return replay(
        ActivityIngest(Inputs(spark, data_dir), scratch_folder(spark, "ingest"))
    )


def _with_hash_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn(*_CANDIDATE_JOIN_KEYS, F.xxhash64("activity_date", "hit_id"))
