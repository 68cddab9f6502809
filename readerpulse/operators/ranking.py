"""Global row numbering and top-N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.storage.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by``, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and materialized so that a task retry cannot change the partition boundaries.
    Each partition's offset then depends only on the sizes of the preceding partitions: one row per partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranking",
    )
    preceding_row_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = (
        indexed_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .select("_range", (preceding_row_count + 1 - F.col("first_id")).alias("_shift"))
    )
    return indexed_df.join(F.broadcast(offsets), "_range").selectExpr(
        *df.columns, f"_id + _shift AS {output_col}"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit within each partition before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).where(F.col("place") <= n)
    return top_rows.withColumn("place", F.col("place").cast("long"))
