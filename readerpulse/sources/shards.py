"""Read and write daily exports: one CSV shard per day, with the date stored only in the shard name."""

import csv
import re
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.sources.schemas import SCHEMAS
from readerpulse.storage.csv_files import read_csv, write_csv
from readerpulse.storage.files import HadoopFileSystem

# The shard name prefix of each table that can be sharded.
SHARD_PREFIXES = {"account_snapshots": "accounts", "content_catalogue": "catalogue"}


def write_shards(
    table: str, df: DataFrame, shard_dir: str, rebalance: bool = True
) -> None:
    """Write ``df`` to a new directory as daily shards named ``<prefix>_yyyyMMdd``. Large shards span multiple files.

    If ``rebalance`` is false, the shuffle is skipped and each task writes a file for every date it holds.
    """
    export_df = df.select(*SCHEMAS[table].names)
    write_csv(
        export_df.hint("rebalance", "dt") if rebalance else export_df,
        shard_dir,
        split_by=["dt"],
    )
    fs = HadoopFileSystem(df.sparkSession)
    for day in fs.partition_dates(shard_dir, "dt"):
        fs.rename(
            f"{shard_dir}/dt={day}", f"{shard_dir}/{SHARD_PREFIXES[table]}_{day:%Y%m%d}"
        )


def find_shards(
    spark: SparkSession,
    table: str,
    shard_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> dict[str, date]:
    """Return the path and date of each shard in the inclusive date range, without opening any files."""
    matches = (
        re.fullmatch(_shard_name(table), name)
        for name in HadoopFileSystem(spark).names(shard_dir)
    )
    shard_dates = {
        f"{shard_dir}/{m[0]}": datetime.strptime(m[1], "%Y%m%d").date()
        for m in matches
        if m
    }
    return {
        path: day for path, day in shard_dates.items() if start_date <= day <= end_date
    }


def group_shards_by_header(
    spark: SparkSession, shards: Collection[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group shard paths by the column names in their header line, skipping empty shards."""
    fs, shards_by_header = HadoopFileSystem(spark), {}
    for shard in shards:
        if header_line := fs.first_line(shard):
            shards_by_header.setdefault(
                tuple(next(csv.reader([header_line]))), []
            ).append(shard)
    return shards_by_header


def read_shards(
    spark: SparkSession, table: str, shards_by_header: dict[tuple[str, ...], list[str]]
) -> DataFrame:
    """Read the shards grouped by :func:`group_shards_by_header` into one DataFrame.

    Declared columns are selected by name, regardless of header order, and ``dt`` is parsed from the shard name.
    """
    df = spark.createDataFrame([], SCHEMAS[table]).limit(0)
    shard_date = F.regexp_extract(
        "_metadata.file_path", rf"/{_shard_name(table)}(?:/[^/]+)?$", 1
    )
    for header, shards in shards_by_header.items():
        shard_df = read_csv(spark, shards, text_schema(header))
        df = df.union(
            shard_df.withColumn("dt", F.to_date(shard_date, "yyyyMMdd")).select(
                *df.columns
            )
        )
    return df


def text_schema(column_names: Collection[str]) -> StructType:
    schema = StructType()
    for name in column_names:
        schema.add(name, "string")
    return schema


def _shard_name(table: str) -> str:
    """Return the regex for a table's shard names. A shard is either a single file or a directory of files."""
    return rf"{SHARD_PREFIXES[table]}_([0-9]{{8}})(?:\.csv)?"
