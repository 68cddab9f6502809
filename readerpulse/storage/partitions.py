"""Overwrite individual partitions of a Parquet table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from readerpulse.storage.files import HadoopFileSystem


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Collection[date | str],
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions for the given ``values`` of ``column`` with ``df``, leaving the others unchanged.

    Spark stages the new files and swaps them in on commit, so existing rows stay readable during the write
    and are preserved if it fails.
    """
    fs = HadoopFileSystem(df.sparkSession)
    files_before = {
        directory: fs.names(directory)
        for directory in (f"{path}/{column}={value}" for value in values)
    }

    writer = df.write.options(**(options or {})).partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    # Dynamic overwrite skips partitions with no new rows, so write those as empty to clear any stale data.
    for directory, filenames in files_before.items():
        if not fs.exists(directory) or (filenames and fs.names(directory) == filenames):
            df.drop(column).limit(0).write.mode("overwrite").parquet(directory)
