"""Access to the five input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.config import CATALOGUE_DAYS, OUTCOME_DAYS, USAGE_DAYS, DayRange
from readerpulse.sources.schemas import (
    SCHEMAS,
    SchemaMismatchError,
    find_schema_mismatches,
)
from readerpulse.sources.shards import (
    SHARD_PREFIXES,
    find_shards,
    read_shards,
    group_shards_by_header,
    text_schema,
)
from readerpulse.storage.files import HadoopFileSystem

# The date column of each dated source, and the date range that a run reads from it.
SOURCE_DATE_RANGES = {
    "activity": ("activity_date", USAGE_DAYS),
    "account_snapshots": ("dt", DayRange(USAGE_DAYS.oldest, OUTCOME_DAYS.newest)),
    "content_catalogue": ("dt", CATALOGUE_DAYS),
}


@dataclass(frozen=True)
class Source:
    """The location of an input table: Parquet or, if ``sharded``, a directory of date-stamped daily CSV shards."""

    location: str
    sharded: bool = False


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from ``sources``, falling back to ``<data_dir>/<name>.parquet`` (optionally date-partitioned).

    If ``loaded_by`` is set, the clickstream is read as of that date, excluding hits that were loaded later.
    """

    spark: SparkSession
    data_dir: str | None
    loaded_by: date | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    run_dates: Sequence[date] = ()

    def __post_init__(self) -> None:
        for table, source in self.sources.items():
            if table not in (SHARD_PREFIXES if source.sharded else SCHEMAS):
                raise ValueError(f"{table} is not a source, or does not come in shards")

    def for_runs(self, run_dates: Sequence[date]) -> Self:
        """Return a copy that only reads shards within the date range these runs need."""
        return replace(self, run_dates=tuple(run_dates))

    @property
    def activity(self) -> DataFrame:
        """The clickstream: one row per delivered hit."""
        hits_df = self.read("activity")
        return (
            hits_df.where(F.col("load_date") <= self.loaded_by)
            if self.loaded_by
            else hits_df
        )

    @property
    def snapshots(self) -> DataFrame:
        """The daily account export: one row per contract and day."""
        return self.read("account_snapshots")

    @property
    def catalogue(self) -> DataFrame:
        """The daily export of web and phone articles."""
        return self.read("content_catalogue")

    @property
    def tablet_articles(self) -> DataFrame:
        """The undated reference table of tablet edition articles."""
        return self.read("content_reference")

    @property
    def product_rules(self) -> DataFrame:
        """The products included in the audience, keyed by lowercase name."""
        return self.read("product_rules")

    def source(self, table: str) -> Source:
        if table not in self.sources and self.data_dir is None:
            raise ValueError(
                f"Neither the environment nor a data folder says where {table} is"
            )
        return self.sources.get(table) or Source(
            f"{self.data_dir.rstrip('/')}/{table}.parquet"
        )

    def stored_bytes(self, *tables: str) -> int:
        """Return the total stored size in bytes of the given tables (all by default)."""
        return sum(
            HadoopFileSystem(self.spark).total_bytes(self.source(table).location)
            for table in tables or SCHEMAS
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self.source(table).sharded:
            return read_shards(self.spark, table, self._shards[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self.source(table).location
        )

    def check(self, *tables: str) -> None:
        """Validate the schemas of the given tables (all by default).

        Raises one error listing every missing or wrongly typed column, since a read would silently return nulls.
        """
        errors = {
            table: dict.fromkeys(
                error
                for schema in self._schemas(table)
                for error in find_schema_mismatches(table, schema)
            )
            for table in tables or SCHEMAS
        }
        if any(errors.values()):
            raise SchemaMismatchError(
                "\n".join(
                    f"{name}: {'; '.join(msgs)}"
                    for name, msgs in errors.items()
                    if msgs
                )
            )

    def _schemas(self, table: str) -> list[StructType]:
        """Return the schemas from all shard headers, or from the first and last Parquet files sorted by name."""
        source = self.source(table)
        if source.sharded:
            return [
                text_schema(header).add("dt", "date") for header in self._shards[table]
            ]
        files = sorted(self.read(table).inputFiles())
        if len(files) == 1:
            return [self.spark.read.parquet(source.location).schema]
        reader = self.spark.read.option("basePath", source.location)
        return [reader.parquet(unquote(file)).schema for file in files[:1] + files[-1:]]

    @cached_property
    def _shards(self) -> dict[str, dict[tuple[str, ...], list[str]]]:
        shards = {}
        for table in (
            table for table, source in self.sources.items() if source.sharded
        ):
            shard_dir = self.sources[table].location
            days = SOURCE_DATE_RANGES[table][1]
            if not HadoopFileSystem(self.spark).exists(shard_dir):
                raise FileNotFoundError(
                    f"There is no folder {shard_dir} with the shards of {table}"
                )
            bounds = (
                (
                    days.first_day(min(self.run_dates)),
                    days.last_day(max(self.run_dates)),
                )
                if self.run_dates
                else ()
            )
            shards[table] = group_shards_by_header(
                self.spark, find_shards(self.spark, table, shard_dir, *bounds)
            )
        return shards
