"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.operators.joins import lookup_join
from readerpulse.storage.scratch import Store, materialize, scratch_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each connected ``node``, given undirected edges between ``a`` and ``b``.

    In each iteration, every node picks as its leader the first of itself and its neighbours in a pseudo-random
    order, and nodes with the same leader are merged. The graph shrinks geometrically, so even a long chain needs
    only O(log n) iterations. Each iteration is materialized to truncate the lineage and kept until the end.
    """
    with scratch_tables() as store:
        edges = _materialize_edges(input_edges, store)
        leader_mappings = [_select_leaders(edges, 0, store)]
        while True:
            edges = _materialize_edges(
                _relabel_nodes(edges, ["a", "b"], leader_mappings[-1]), store
            )
            if edges.isEmpty():
                break
            # Using a seed twice collapses any star: first its centre takes the minimum label, then its leaves.
            leader_mappings.append(
                _select_leaders(edges, len(leader_mappings) // 2, store)
            )

        labels = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            labels = store(_relabel_nodes(mapping, ["leader"], labels), "components")
        return materialize(
            labels.withColumnRenamed("leader", "component"), "components"
        )


def _materialize_edges(input_edges: DataFrame, store: Store) -> DataFrame:
    edges = (
        input_edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return store(edges, "edges")


def _select_leaders(edges: DataFrame, seed: int, store: Store) -> DataFrame:
    endpoints_sql = ", ".join(
        f"struct(xxhash64({seed}, {node}) AS position, {node} AS name)"
        for node in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({endpoints_sql}) AS candidate"
    )
    return store(
        candidates.groupBy("node").agg(F.expr("min(candidate).name AS leader")),
        "leaders",
    )


def _relabel_nodes(
    stored_df: DataFrame, columns: Sequence[str], leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` with its leader, leaving nodes without a leader unchanged."""
    result = stored_df
    for column in columns:
        mapping = leaders.selectExpr(f"node AS {column}", "leader AS new_name")
        joined = lookup_join(
            result,
            mapping,
            [column],
            "left",
            spread_by=stored_df.columns,
            hot_keys_from=stored_df,
        )
        result = joined.withColumn(column, F.coalesce("new_name", column)).select(
            *stored_df.columns
        )
    return result
