"""The Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018), limited to what clustering requires.

Each tree node assigns its sets to a few children, based on their MinHash tokens at positions selected by the node.
Similar sets are likely to collide along some path, and independent trees raise that probability to the target recall.

Branching never splits a cluster of near duplicates, and comparing all its pairs would be quadratic. The members of
each top-level node are therefore compared with one pivot first. Sets connected this way need no pairwise comparison,
and a node is small once few of its sets are outside its largest component. Small nodes are compared exhaustively, as
are the nodes left at maximum depth, in blocks distributed across tasks. Every edge is verified on the full sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from readerpulse.llm.linking import find_linked_components, compute_spanning_edges
from readerpulse.llm.set_sketches import (
    SIGNATURE_LENGTH,
    count_signature_matches,
    find_similar_pairs,
)
from readerpulse.operators.joins import broadcast_if_small, lookup_join
from readerpulse.storage.scratch import Store


@dataclass(frozen=True)
class Search:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    ``recall`` is the probability of finding a pair exactly at the ``similarity_percent`` threshold. The fields after
    it affect only cost. Increasing ``children`` uses more tokens per level, which produces smaller nodes.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    recall: float = 0.9999
    children: int = 2
    levels: int = 3
    small_node: int = 512
    block_sets: int = 1024
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not (
            20 <= self.similarity_percent <= 100
            and 0 < self.recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Give a similarity of 20 to 100 percent, a recall below 1 and at least one word"
            )

    def tokens_per_level(self) -> int:
        """Return the largest token count for which a pair at the threshold is still expected to share one child."""
        return max(
            1, int(log(self.children) / -log(min(self.similarity_percent / 100, 0.95)))
        )

    def min_agreement(self) -> int:
        """Return the signature matches required for verification. The cutoff uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def trees(self) -> int:
        match_counts = np.arange(self.min_agreement(), SIGNATURE_LENGTH + 1)
        match_probs = self._agreement_odds()[match_counts]
        survival_prob = 1.0
        for _ in range(self.levels):
            survival_prob = (
                1
                - (
                    1
                    - survival_prob
                    * (match_counts / SIGNATURE_LENGTH) ** self.tokens_per_level()
                )
                ** self.children
            )
        return next(
            num_trees
            for num_trees in count(1)
            if match_probs @ (1 - (1 - survival_prob) ** num_trees) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        p = self.similarity_percent / 100
        n = SIGNATURE_LENGTH
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def cluster_similar_sets(
    sets: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    config: Search,
    store: Store,
) -> DataFrame:
    """Return ``set_id`` and ``component`` for every set with at least one similarity edge.

    ``sets`` is a materialized table of distinct sets with ``set_id``, ``signature`` and ``text_bytes``.
    ``load_texts`` returns ``set_id`` and ``text`` for a given subset of its rows.
    """
    members = _build_top_nodes(sets, config, store)
    candidates = store(
        sets.join(broadcast_if_small(members.select("set_id").distinct()), "set_id"),
        "crowd",
    )
    texts = store(load_texts(candidates), "texts")

    # Sets near the same pivot share a bucket (``home``), so a text is shuffled once for all its candidates there.
    pivot_pairs = store(_find_near_pivots(members, candidates, config), "pivots")
    candidates = store(_assign_home_pivots(candidates, pivot_pairs, store), "homes")
    pivots = candidates.join(
        broadcast_if_small(pivot_pairs.selectExpr("pivot AS set_id").distinct()),
        "set_id",
    )
    probes = lookup_join(
        pivot_pairs,
        candidates.selectExpr("set_id AS pivot", "home"),
        ["pivot"],
        spread_by=["set_id"],
    )
    edges = _verify_candidates(probes, pivots, texts, config, store)

    components = broadcast_if_small(find_linked_components(edges, store))
    candidates = candidates.join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    probes = _find_candidate_probes(
        _expand_to_leaves(members, candidates, config, store), candidates, config, store
    )
    return find_linked_components(
        edges.union(_verify_candidates(probes, candidates, texts, config, store)), store
    )


def _expand_nodes(members: DataFrame, config: Search) -> DataFrame:
    tokens_sql = ", ".join(
        f"substring(signature, 2 * int(pmod(xxhash64(node, child, {token_index}), {SIGNATURE_LENGTH})) + 1, 2)"
        for token_index in range(config.tokens_per_level())
    )
    children = members.selectExpr(
        "set_id",
        "signature",
        "node",
        f"explode(sequence(1, {config.children})) AS child",
    )
    return children.selectExpr(f"xxhash64(node, child, {tokens_sql}) AS node", "set_id")


def _build_top_nodes(sets: DataFrame, config: Search, store: Store) -> DataFrame:
    """Return the members and pivot of each first-level node that has more than one member."""
    members = _expand_nodes(
        sets.withColumn("node", F.expr(f"explode(sequence(1L, {config.trees()}L))")),
        config,
    )
    node_stats = members.groupBy("node").agg(
        F.min("set_id").alias("pivot"), F.count("*").alias("size")
    )
    multi_member_nodes = store(node_stats.where("size > 1").drop("size"), "nodes")
    return store(
        lookup_join(members, multi_member_nodes, ["node"], spread_by=["set_id"]),
        "members",
    )


def _find_near_pivots(
    members: DataFrame, candidates: DataFrame, config: Search
) -> DataFrame:
    """Pair each set with the pivots of its nodes, keeping pairs that meet the signature match threshold."""
    pairs = members.where("set_id != pivot").select("set_id", "pivot").distinct()
    with_signatures = pairs.join(
        broadcast_if_small(candidates.select("set_id", "text_bytes", "signature")),
        "set_id",
    )
    pivot_signatures = candidates.selectExpr("set_id AS pivot", "signature AS theirs")
    token_match_sql = "substring(signature, at, 2) = substring(theirs, at, 2)"
    match_count = F.expr(
        f"size(filter(sequence(1, {2 * SIGNATURE_LENGTH}, 2), at -> {token_match_sql}))"
    )
    joined = lookup_join(
        with_signatures,
        pivot_signatures,
        ["pivot"],
        spread_by=["set_id"],
        hot_keys_from=members,
    )
    return joined.where(match_count >= config.min_agreement()).select(
        "set_id", "text_bytes", "pivot"
    )


def _assign_home_pivots(
    candidates: DataFrame, pivot_pairs: DataFrame, store: Store
) -> DataFrame:
    """Assign each set a ``home`` bucket by following the lowest-id matching pivot for up to two hops."""
    first_hops = store(
        pivot_pairs.groupBy("set_id").agg(F.min("pivot").alias("first_step")), "steps"
    )
    second_hops = first_hops.selectExpr(
        "set_id AS first_step", "first_step AS second_step"
    )
    paths = lookup_join(
        first_hops, second_hops, ["first_step"], "left", spread_by=["set_id"]
    )
    bucket = F.coalesce("second_step", "first_step", "set_id")
    return candidates.join(broadcast_if_small(paths), "set_id", "left").select(
        *candidates.columns, bucket.alias("home")
    )


def _expand_to_leaves(
    members: DataFrame, candidates: DataFrame, config: Search, store: Store
) -> DataFrame:
    """Split nodes until they are small or at maximum depth, and return the members of multi-component leaves.

    ``outside`` flags the members that are not in their leaf's largest component.
    """
    leaves = []
    for level in range(1, config.levels + 1):
        with_components = members.join(
            broadcast_if_small(candidates.select("set_id", "component")), "set_id"
        )
        mixed_nodes = store(
            _find_multi_group_nodes(
                with_components, config.small_node if level < config.levels else inf
            ),
            "nodes",
        )
        node_members = lookup_join(
            with_components,
            mixed_nodes,
            ["node"],
            spread_by=["set_id"],
            hot_keys_from=members,
        )
        leaves.append(
            node_members.where("is_small").selectExpr(
                "node", "set_id", "component != largest AS outside"
            )
        )
        if mixed_nodes.where("NOT is_small").count() == 0:
            break
        with_signatures = node_members.where("NOT is_small").join(
            broadcast_if_small(candidates.select("set_id", "signature")), "set_id"
        )
        members = store(_expand_nodes(with_signatures, config), "members")
    return reduce(DataFrame.union, leaves)


def _find_multi_group_nodes(members: DataFrame, small_node_limit: float) -> DataFrame:
    """Return multi-component nodes with their largest component, deduplicating small nodes with identical members."""
    component_stats = members.groupBy("node", "component").agg(
        F.expr("count(*) AS size"), F.expr("bit_xor(xxhash64(set_id)) AS members")
    )
    node_stats = component_stats.groupBy("node").agg(
        F.expr("max(struct(size, component)).component AS largest"),
        F.expr("sum(size) - max(size) AS outsiders"),
        F.expr("bit_xor(members) AS members"),
    )
    mixed_nodes = node_stats.where("outsiders > 0").withColumn(
        "is_small", F.col("outsiders") <= small_node_limit
    )
    equivalent_nodes = mixed_nodes.groupBy(
        "largest", "is_small", F.expr("if(is_small, members, node) AS members")
    )
    return equivalent_nodes.agg(F.min("node").alias("node")).drop("members")


def _find_candidate_probes(
    leaves: DataFrame, candidates: DataFrame, config: Search, store: Store
) -> DataFrame:
    """Compare each leaf's ``outside`` sets with all its members by signature, and return the buckets to probe."""
    min_matches = config.min_agreement()

    def compare_signatures(block_pair: pa.Table) -> pa.Table:
        left = block_pair.filter(block_pair["is_left"])
        right = block_pair.filter(pc.invert(block_pair["is_left"]))
        is_match = (
            count_signature_matches(left["signature"], right["signature"])
            >= min_matches
        )
        is_match &= (
            left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        )
        is_match &= (
            left["set_id"].to_numpy()[:, None] > right["set_id"].to_numpy()
        ) | ~right["outside"].to_numpy()
        buckets, bucket_indices = np.unique(
            right["home"].to_numpy(), return_inverse=True
        )
        probe_mask = np.zeros((len(left), len(buckets)), bool)
        rows, columns = np.nonzero(is_match)
        probe_mask[rows, bucket_indices[columns]] = True
        rows, columns = np.nonzero(probe_mask)
        return (
            left.select(["set_id", "text_bytes"])
            .take(rows)
            .append_column("home", pa.array(buckets[columns]))
        )

    join_sides = leaves.selectExpr(
        "node AS place",
        "set_id",
        "outside",
        "explode(if(outside, array(true, false), array(false))) AS is_left",
    )
    payload = broadcast_if_small(
        candidates.select("set_id", "text_bytes", "signature", "component", "home")
    )
    block_pairs = _group_block_pairs(
        store(join_sides, "leaves"), f"1 / {config.block_sets}", payload, store
    )
    return block_pairs.applyInArrow(
        compare_signatures, "set_id long, text_bytes int, home long"
    )


def _verify_candidates(
    probes: DataFrame,
    bucket_members: DataFrame,
    texts: DataFrame,
    config: Search,
    store: Store,
) -> DataFrame:
    """Compare each bucket's probes with its members on the full sets, and return spanning edges for the matches."""
    shingle_words = config.shingle_words
    similarity_percent = config.similarity_percent

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        ids, first_rows, set_indices = np.unique(
            block_pair["set_id"].to_numpy(), return_index=True, return_inverse=True
        )
        is_left = block_pair["is_left"].to_numpy()
        distinct_texts = block_pair["text"].take(first_rows).combine_chunks()
        left, right = find_similar_pairs(
            distinct_texts,
            set_indices[is_left],
            set_indices[~is_left],
            shingle_words,
            similarity_percent,
        )
        nodes, roots = compute_spanning_edges(ids[left], ids[right])
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    def tag_join_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            F.col("home").alias("place"),
            "set_id",
            "text_bytes",
            F.lit(is_left).alias("is_left"),
        )

    join_sides = store(
        tag_join_side(probes, True)
        .distinct()
        .union(tag_join_side(bucket_members, False)),
        "visits",
    )
    # Never broadcast the texts: near duplicates compress so well that file size underestimates in-memory size.
    block_pairs = _group_block_pairs(
        join_sides,
        f"greatest(text_bytes / {config.block_bytes}, 1 / {config.block_sets})",
        texts,
        store,
    )
    return store(block_pairs.applyInArrow(verify_block_pair, "a long, b long"), "links")


def _group_block_pairs(
    join_sides: DataFrame, block_fraction_sql: str, payload: DataFrame, store: Store
) -> GroupedData:
    """Split both sides of each ``place`` key into size-bounded blocks, and group by (left, right) block pair."""
    block_counts = join_sides.groupBy("place").agg(
        F.expr(f"ceil(sum({block_fraction_sql}) FILTER (WHERE is_left)) AS lefts"),
        F.expr(f"ceil(sum({block_fraction_sql}) FILTER (WHERE NOT is_left)) AS rights"),
    )
    with_block_counts = lookup_join(
        join_sides,
        store(block_counts.dropna(), "blocks"),
        ["place"],
        spread_by=["set_id"],
    )
    replicated = with_block_counts.selectExpr(
        *join_sides.columns,
        "pmod(xxhash64(set_id), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS other",
    ).selectExpr(
        *join_sides.columns,
        "if(is_left, own, other) AS left_block",
        "if(is_left, other, own) AS right_block",
    )
    return replicated.join(payload, "set_id").groupBy(
        "place", "left_block", "right_block"
    )
