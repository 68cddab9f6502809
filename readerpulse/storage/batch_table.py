"""A Parquet table updated in numbered batches with exactly-once semantics."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from readerpulse.storage.files import HadoopFileSystem

NO_BATCH = -1

# A partition that spans this many batch directories is compacted into one to keep reads fast.
MAX_FOLDERS_PER_SPLIT = 64

_UNPARTITIONED = ""

# The data is mostly reader, session and article IDs, which compress poorly with the default codec.
_WRITE_OPTIONS = {"partitionOverwriteMode": "static", "compression": "zstd"}


class BatchTable:
    """An idempotent sink for incremental and streaming jobs, optionally partitioned by the date column ``split_by``.

    Each batch writes its own directory, then a commit file listing the batches that make up each partition (split).
    Readers see the previous state until the commit, and committed batch IDs are skipped, so a job can fail at any
    point and be rerun safely. Batch IDs must increase, and only one writer at a time is supported.

    Rows are rebalanced by the partition column before writing to avoid small files. Set ``clustered`` to skip that
    shuffle when each task already holds rows for only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._split_by = split_by
        self._clustered = clustered
        self._files = HadoopFileSystem(spark)
        self._commit = self._latest_commit()

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or ``NO_BATCH``."""
        return self._commit["batch"]

    @property
    def clock(self) -> date | None:
        """The event-time high-water mark recorded by the latest batch."""
        return self._commit["clock"] and date.fromisoformat(self._commit["clock"])

    def exists(self) -> bool:
        return self.last_batch != NO_BATCH

    def splits(self, after_batch: int = NO_BATCH) -> list[date]:
        """Return the dates of non-empty partitions, optionally only those written after ``after_batch``."""
        manifest = self._commit["splits"].items()
        return [
            date.fromisoformat(partition)
            for partition, batch_ids in manifest
            if max(batch_ids) > after_batch
        ]

    def read(
        self,
        partitions: Collection[date] | None = None,
        after_batch: int = NO_BATCH,
        layers: slice = slice(None),
    ) -> DataFrame:
        """Read committed rows, optionally limited to ``partitions`` and to batches after ``after_batch``.

        ``layers`` selects a slice of each partition's batches, ordered oldest first.
        """
        if not self.exists():
            raise FileNotFoundError(f"No batch has been committed to {self._path}")
        schema = StructType.fromJson(self._commit["schema"])
        paths = [
            self._folder(batch_id, partition)
            for partition, batch_ids in self._commit["splits"].items()
            if partitions is None or date.fromisoformat(partition) in partitions
            for batch_id in batch_ids[layers]
            if batch_id > after_batch
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def batch_counts(self) -> dict[date, int]:
        """Return the number of batches in each partition."""
        return {
            date.fromisoformat(day): len(batch_ids)
            for day, batch_ids in self._commit["splits"].items()
            if day
        }

    def crowded_splits(self) -> list[date]:
        return [
            partition
            for partition, count in self.batch_counts().items()
            if count >= MAX_FOLDERS_PER_SPLIT
        ]

    def append(
        self, batch_id: int, df: DataFrame, event_time: date | None = None
    ) -> None:
        """Append rows to the table, compacting partitions that have reached ``MAX_FOLDERS_PER_SPLIT``."""
        partitions_to_compact = self.crowded_splits()
        if partitions_to_compact:
            existing_df = self.read(partitions_to_compact)
            df = df.unionByName(
                existing_df.hint("rebalance", self._split_by)
                if self._clustered
                else existing_df
            )
        self.replace(batch_id, df, partitions_to_compact, event_time)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[date],
    ) -> None:
        """Replace the existing rows that match ``keys_df`` with ``df``. Both must fall within ``partitions``."""
        if not set(partitions).isdisjoint(self.splits()):
            df = df.unionByName(
                self.read(partitions).join(keys_df, keys_df.columns, "left_anti")
            )
        self.replace(batch_id, df, partitions)

    def replace(
        self,
        batch_id: int,
        df: DataFrame,
        partitions: Collection[date] | None = None,
        event_time: date | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``, which may be derived from this table."""
        if batch_id <= self.last_batch:
            return
        committed = self._commit["splits"]
        replaced = set(committed if partitions is None else map(str, partitions))
        manifest = {
            partition: batch_ids
            for partition, batch_ids in committed.items()
            if partition not in replaced
        }
        for partition in self._write(batch_id, df):
            manifest[partition] = [*manifest.get(partition, []), batch_id]
        schema = df.schema.jsonValue()
        self._record(
            {
                "batch": batch_id,
                "clock": event_time and str(event_time),
                "splits": manifest,
                "schema": schema,
            }
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that the current commit no longer references, for a retention job to expire."""
        return [
            self._folder(batch_id, partition)
            for batch_id in self._committed_batches()
            for partition in self._written_splits(batch_id)
            if batch_id <= self.last_batch
            and batch_id not in self._commit["splits"].get(partition, [])
        ]

    def _write(self, batch_id: int, df: DataFrame) -> list[str]:
        if self._split_by:
            clustered_df = (
                df if self._clustered else df.hint("rebalance", self._split_by)
            )
            writer = clustered_df.write.partitionBy(self._split_by)
        else:
            writer = df.write
        writer.mode("overwrite").options(**_WRITE_OPTIONS).parquet(
            self._folder(batch_id)
        )
        return self._written_splits(batch_id)

    def _written_splits(self, batch_id: int) -> list[str]:
        if not self._split_by:
            return [_UNPARTITIONED]
        return [
            str(day)
            for day in self._files.partition_dates(
                self._folder(batch_id), self._split_by
            )
        ]

    def _folder(self, batch_id: int, partition: str = _UNPARTITIONED) -> str:
        batch_dir = f"{self._path}/batch={batch_id}"
        return f"{batch_dir}/{self._split_by}={partition}" if partition else batch_dir

    def _committed_batches(self) -> list[int]:
        names = self._files.names(f"{self._path}/_commits")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _latest_commit(self) -> dict:
        batch_ids = self._committed_batches()
        if not batch_ids:
            return {"batch": NO_BATCH, "clock": None, "splits": {}}
        return json.loads(
            self._files.read_text(f"{self._path}/_commits/{batch_ids[-1]}.json")
        )

    def _record(self, commit: dict) -> None:
        commit_path = f"{self._path}/_commits/{commit['batch']}"
        self._files.write_text(f"{commit_path}.pending", json.dumps(commit))
        self._files.rename(f"{commit_path}.pending", f"{commit_path}.json")
        self._commit = commit
