"""Subtotals and co-occurrence counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import ALL
from readerpulse.functions.phrases import sql_text


def with_total_rows(df: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to 'All'. Unlike a cube, this preserves the partitioning."""
    return df.withColumn(column, F.expr(f"explode(array({column}, '{ALL}'))"))


def count_shared_users(
    memberships: DataFrame, column: str, items: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``users`` shared by each overlapping pair of ``item_a`` and ``item_b``, including self-pairs.

    ``items`` is the short, fixed list of the column's values, such as the products. Users are first counted by
    item set. Each item then gets one conditional sum per other item, which avoids generating pairs per user.
    """
    map_entries = ", ".join(
        f"{item}, sum(if(array_contains(held, {item}), count, 0))"
        for item in map(sql_text, items)
    )
    return (
        memberships.groupBy(*by, "userid")
        .agg(F.sort_array(F.collect_set(column)).alias("held"))
        .groupBy(*by, "held")
        .count()
        .withColumn("item_a", F.explode("held"))
        .groupBy(*by, "item_a")
        .agg(F.expr(f"CAST(map({map_entries}) AS MAP<STRING, BIGINT>) AS shared"))
        .selectExpr(*by, "item_a", "explode(shared) AS (item_b, users)")
        .where("users > 0")
    )
