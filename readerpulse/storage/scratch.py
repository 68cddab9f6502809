"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from readerpulse.storage.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame, str], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="readerpulse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return HadoopFileSystem(spark).make_temporary_folder(
        shared_folder(spark), f"readerpulse-{purpose}"
    )


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create an empty directory in shared storage that is deleted when the context exits."""
    return HadoopFileSystem(spark).temporary_folder(
        shared_folder(spark), f"readerpulse-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and, unlike caching, gives downstream steps column pruning and a known size.
    """
    return _materialize(scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so that long-running streams do not accumulate files."""
    with temporary_folder(rows.sparkSession, purpose) as temp_dir:
        yield _materialize(temp_dir, rows)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows, purpose: stack.enter_context(materialized(rows, purpose))


def _materialize(directory: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")
