"""Connected components over the edges between similar sets."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.operators.components import connected_components
from readerpulse.operators.joins import lookup_join
from readerpulse.storage.scratch import Store


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node in the edge list and the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def find_linked_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``set_id`` and ``component`` for the endpoints of materialized edges from a set ``a`` to a hub ``b``.

    Most components are a single star around a hub and are resolved in one aggregation. A set in multiple stars
    bridges their hubs, and only those bridge edges go through iterative graph contraction.
    """
    star_edges = edges.selectExpr("explode(array(a, b)) AS set_id", "b AS hub")
    hub_assignments = store(
        star_edges.groupBy("set_id").agg(
            F.min("hub").alias("node"), F.max("hub").alias("last")
        ),
        "stars",
    )
    multi_hub_sets = hub_assignments.where("node < last")
    if multi_hub_sets.isEmpty():
        return hub_assignments.selectExpr("set_id", "node AS component")
    bridge_edges = lookup_join(
        star_edges.distinct(), multi_hub_sets, ["set_id"], spread_by=["hub"]
    )
    hub_components = connected_components(
        bridge_edges.selectExpr("node AS a", "hub AS b")
    )
    set_components = lookup_join(
        hub_assignments, hub_components, ["node"], "left", spread_by=["set_id"]
    )
    return store(
        set_components.selectExpr("set_id", "nvl(component, node) AS component"),
        "groups",
    )
