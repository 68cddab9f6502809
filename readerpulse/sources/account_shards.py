"""Load daily CSV shards into a date-partitioned Parquet table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerpulse.config import DEFAULT_RUN_DATE, OUTCOME_DAYS, USAGE_DAYS
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.sources.shards import (
    find_shards,
    read_shards,
    group_shards_by_header,
    write_shards,
)
from readerpulse.storage.files import HadoopFileSystem
from readerpulse.storage.partitions import replace_partitions
from readerpulse.storage.scratch import temporary_folder
from readerpulse.storage.warehouse import Warehouse

_ACCOUNTS = "account_snapshots"


def load_shards(
    spark: SparkSession,
    shard_dir: str,
    table_dir: str,
    start_date: date,
    end_date: date,
    table: str = _ACCOUNTS,
) -> DataFrame:
    """Load the shards in a date range into a table partitioned by ``dt``, and return the table.

    Each shard overwrites its date partition. Dates with no shard or outside the range are left unchanged.
    """
    HadoopFileSystem(spark).make_folder(table_dir)
    shards = find_shards(spark, table, shard_dir, start_date, end_date)
    if shards:
        replace_partitions(
            read_shards(spark, table, group_shards_by_header(spark, shards)),
            table_dir,
            "dt",
            shards.values(),
        )
    return spark.read.schema(SCHEMAS[table]).parquet(table_dir)


def account_shard_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the snapshots as daily CSV shards, then load those the run needs into a date-partitioned table."""
    start_date = USAGE_DAYS.first_day(run_date)
    end_date = OUTCOME_DAYS.last_day(run_date)
    table_dir = Warehouse(spark, output_dir).path(_ACCOUNTS)
    with temporary_folder(spark, "shards") as temp_dir:
        write_shards(
            _ACCOUNTS, Inputs(spark, data_dir).snapshots, f"{temp_dir}/delivery"
        )
        return load_shards(
            spark, f"{temp_dir}/delivery", table_dir, start_date, end_date
        )
