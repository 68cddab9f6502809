"""Exact percentiles of integer values, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size``, ``total`` and one column per named percentile, using linear interpolation.

    Nulls are ignored. Rows are first aggregated into a histogram, and only the histogram is sorted.
    Non-negative integers that sum to N have at most about sqrt(2N) distinct values, so even a group of all
    readers stays small. Positions are kept in integer hundredths, which makes each result the double
    nearest to the true percentile.
    """
    non_null = df.where(f"{value_col} IS NOT NULL")
    histogram = non_null.groupBy(*keys, value_col).agg(
        F.expr("count(*) AS occurrences")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = histogram.withColumns(
        {
            "size": F.sum("occurrences").over(group_window),
            "reached": F.sum("occurrences").over(cumulative_window),
        }
    )

    agg_exprs = [f"sum({value_col} * occurrences) AS total"]
    output_exprs = ["size", "total"]
    for name, percentile in percentiles.items():
        position = f"{percentile} * (size - 1)"
        lower_col = f"{name}_below"
        upper_col = f"{name}_above"
        agg_exprs.append(
            f"min(if(100 * reached > {position}, double({value_col}), NULL)) AS {lower_col}"
        )
        agg_exprs.append(
            f"min(if(100 * (reached - 1) >= {position}, double({value_col}), NULL)) AS {upper_col}"
        )
        interpolated = f"(100 * {lower_col} + ({upper_col} - {lower_col}) * ({position} % 100)) / 100"
        output_exprs.append(
            f"if({lower_col} = {upper_col}, {lower_col}, {interpolated}) AS {name}"
        )
    return (
        cumulative_counts.groupBy(*keys, "size")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*keys, *output_exprs)
    )
