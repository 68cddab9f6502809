"""Context managers that temporarily tune the Spark session for a job's inputs. They never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil

from pyspark.sql import SparkSession

from readerpulse.sources.inputs import Inputs

# Target source bytes per task. The data expands 10-20x once it is aggregated or sorted.
SOURCE_BYTES_SETTING = "spark.readerpulse.sourceBytesPerTask"
DEFAULT_SOURCE_BYTES = 16 * 1024 * 1024

# The number of shuffle blocks grows quadratically with the task count, so higher values must be set on the session.
MAX_TASKS = 4096

_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.minPartitionNum",
)


def scale_parallelism(inputs: Inputs, *tables: str) -> AbstractContextManager[None]:
    """Scale scan and shuffle partition counts with input size, so larger inputs get more tasks, not larger ones.

    ``tables`` selects the sources to measure and defaults to all of them.
    """
    spark = inputs.spark
    total_bytes = inputs.stored_bytes(*tables)
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = max(
        int(spark.conf.get(SOURCE_BYTES_SETTING, str(DEFAULT_SOURCE_BYTES))),
        ceil(total_bytes / MAX_TASKS),
    )
    task_waves = ceil(total_bytes / bytes_per_task / cores)
    if task_waves <= 1:
        return nullcontext()
    partition_settings = {
        name: str(max(task_waves * cores, int(spark.conf.get(name) or 0)))
        for name in _PARALLELISM_SETTINGS
    }
    # Rows that are mostly labels compress tenfold in a shuffle, so AQE would otherwise coalesce too many partitions.
    coalesce_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(bytes_per_task // 2, 64 * 1024 * 1024)
        )
    }
    return _override_conf(
        spark, partition_settings | _filter_unset_settings(spark, coalesce_settings)
    )


def tune_for_high_cardinality(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune for high-cardinality aggregations, such as one group per session or article read.

    These quickly fill Spark's small first-level hash map, after which nearly every row would be hashed twice.
    """
    return _override_conf(
        spark,
        _filter_unset_settings(
            spark, {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}
        ),
    )


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not already set on the session."""
    session_conf = spark.conf.getAll
    return {name: value for name, value in settings.items() if name not in session_conf}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    overrides = {
        name: value
        for name, value in settings.items()
        if original_conf.get(name) != value
    }
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in overrides:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)
