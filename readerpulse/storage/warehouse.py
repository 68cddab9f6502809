"""Published tables, each stored as a Parquet directory under a common root."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.storage.files import SUCCESS_MARKER, HadoopFileSystem
from readerpulse.storage.partitions import replace_partitions
from readerpulse.storage.scratch import scratch_folder

_RUN_PARTITION = "run_date"
# Full-refresh tables use one constant partition, because Spark only stages and swaps partition overwrites.
_EDITION_PARTITION = "edition"
_EDITION = "current"

# String columns used as lookup keys. The others are categorical, such as products, windows and bins.
_TEXT_KEYS = ("userid", "content_key", "period_current")


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not complete."""


class Warehouse:
    """Stores full-refresh tables, which each run overwrites, and history tables partitioned by run date.

    Existing rows stay readable until a write finishes, and a partition is only complete once it has a success
    marker. If ``root`` is omitted, tables go to a scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or scratch_folder(spark, "tables")
        self.files = HadoopFileSystem(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def rows_path(self, table: str, run_date: date | None = None) -> str:
        """Return the partition directory of a full-refresh table, or of one run in a history table."""
        partition = (
            f"{_RUN_PARTITION}={run_date}"
            if run_date
            else f"{_EDITION_PARTITION}={_EDITION}"
        )
        return f"{self.path(table)}/{partition}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and read it back."""
        output_df = df.withColumn(_EDITION_PARTITION, F.lit(_EDITION))
        replace_partitions(
            output_df,
            self.path(table),
            _EDITION_PARTITION,
            [_EDITION],
            _file_options(df),
        )
        self.files.write_text(f"{self.rows_path(table)}/{SUCCESS_MARKER}")
        return self.spark.read.schema(df.schema).parquet(self.rows_path(table))

    def holds(self, table: str) -> bool:
        return self.files.exists(f"{self.rows_path(table)}/{SUCCESS_MARKER}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._finished(self.rows_path(table)))

    def replace_runs(
        self,
        table: str,
        df: DataFrame,
        run_dates: Sequence[date],
        date_column: str = "period_current",
    ) -> DataFrame:
        """Overwrite the given run date partitions of a history table with ``df`` and read them back."""
        partition_dirs = [
            self.rows_path(table, run_date) for run_date in sorted(set(run_dates))
        ]
        # A constant partition value lets the writer skip its sort.
        partition_value = (
            F.lit(run_dates[0]) if len(partition_dirs) == 1 else F.to_date(date_column)
        )
        output_df = df.withColumn(_RUN_PARTITION, partition_value)
        replace_partitions(
            output_df, self.path(table), _RUN_PARTITION, run_dates, _file_options(df)
        )
        for partition_dir in partition_dirs:
            self.files.write_text(f"{partition_dir}/{SUCCESS_MARKER}")
        return self.spark.read.schema(df.schema).parquet(*partition_dirs)

    def run_dates(self, table: str) -> list[date]:
        """Return the run dates stored in a history table."""
        return self.files.partition_dates(self.path(table), _RUN_PARTITION)

    def read_runs(
        self, table: str, run_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the given runs (all by default) from a history table, ignoring dates with no partition."""
        stored_dates = self.run_dates(table)
        if not stored_dates:
            raise IncompleteTableError(f"No run has been written to {self.path(table)}")
        selected_dates = [
            day for day in stored_dates if run_dates is None or day in run_dates
        ]
        if not selected_dates:
            return self.spark.read.parquet(
                self.rows_path(table, stored_dates[-1])
            ).limit(0)
        return self.spark.read.parquet(
            *(self._finished(self.rows_path(table, day)) for day in selected_dates)
        )

    def abandoned_writes(self, table: str) -> list[str]:
        """Return the non-empty staging directories left by writes that were killed before Spark could clean up."""
        paths = (
            f"{self.path(table)}/{name}" for name in self.files.names(self.path(table))
        )
        return [
            path
            for path in paths
            if "/.spark-staging-" in path and self.files.holds_files(path)
        ]

    def _finished(self, partition_dir: str) -> str:
        if not self.files.exists(f"{partition_dir}/{SUCCESS_MARKER}"):
            raise IncompleteTableError(
                f"{partition_dir} is missing or was not written completely"
            )
        return partition_dir


def _file_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable size statistics, and min/max statistics for categorical columns.

    Every page contains nearly every category, so min/max statistics slow the write without enabling page skipping.
    """
    categorical_columns = (
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in _TEXT_KEYS
    )
    stats_options = {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in categorical_columns
    }
    return {**stats_options, "parquet.size.statistics.enabled": "false"}
