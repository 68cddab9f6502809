from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from readerpulse.llm.chosen_path import Search
from readerpulse.llm.linking import find_linked_components, compute_spanning_edges
from readerpulse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from readerpulse.operators.joins import BROADCAST_LIMIT_SETTING
from readerpulse.storage.scratch import materialize, scratch_tables
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, replace_words, generate_text, words
from tests.work import measured


def brute_force_clusters(texts, shingle_size=5, similarity_percent=80):
    shingles = [
        set(zip(*(text.split()[start:] for start in range(shingle_size))))
        for text in texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= similarity_percent * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(enumerate(component_ids))


def test_matches_brute_force_with_deep_trees_small_blocks_and_distributed_linking(
    spark,
):
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    texts = [replace_words(original, n, n % 7) for n in range(120)] + [
        f"{passage} {generate_text(n, 5 + n)}" for n in range(60)
    ]
    search_config = Search(small_node=3, block_sets=16)
    actual = to_sorted_tuples(
        find_near_duplicates(documents(spark, enumerate(texts)), search_config),
        "doc_id",
        "component_id",
    )
    assert actual == brute_force_clusters(texts)
    assert 20 < len({component for _, component in actual}) < 160


def test_matches_pairs_at_the_similarity_threshold_but_not_below(spark):
    rows = []
    for pair in range(600):
        tokens = words(pair, 104)
        rows += [
            (2 * pair, " ".join(tokens)),
            (2 * pair + 1, " ".join(tokens[: 84 - pair % 2])),
        ]
    dropped = to_sorted_tuples(
        find_near_duplicates(documents(spark, rows)).where("NOT kept"), "doc_id"
    )
    assert dropped == [(2 * pair + 1,) for pair in range(0, 600, 2)]


def test_shuffled_rows_scale_linearly_with_cluster_size(spark):
    original = generate_text("original", 200)
    shuffled_rows = []
    for size in (500, 2000):
        docs = documents(spark, [(n, f"{original} copy{n}") for n in range(size)])
        with measured(spark) as metrics:
            actual = to_sorted_tuples(
                find_near_duplicates(docs, Search(block_sets=64)), "component_id"
            )
        assert Counter(actual) == {(0,): size}
        shuffled_rows.append(metrics.shuffled_rows())
    assert shuffled_rows[1] < 5 * shuffled_rows[0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 200) for seed in "abc")
    rows = [
        (1, first),
        (1, first),
        (1, f"{first} more"),
        (None, first),
        (None, second),
        (None, second),
        (1, third),
    ]
    actual = to_sorted_tuples(
        drop_near_duplicates(documents(spark, [*rows, (8, None), (9, "")])),
        "doc_id",
        "text",
    )
    expected = [
        (1, first[:20]),
        (1, third[:20]),
        (8, None),
        (9, ""),
        (None, second[:20]),
    ]
    assert Counter((doc_id, text and text[:20]) for doc_id, text in actual) == Counter(
        expected
    )


def test_dropping_few_duplicates_avoids_a_shuffle_when_ids_exceed_broadcast_limit(
    spark, no_broadcast
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "20000")
    docs = materialize(
        documents(spark, [(n, generate_text(n % 4000, 20)) for n in range(4005)]),
        "documents",
    )
    deduplicated = drop_near_duplicates(docs)
    with measured(spark) as metrics:
        assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
            (n, generate_text(n, 20)) for n in range(4000)
        ]
    assert metrics.shuffled_rows() == 0


def test_tree_count_grows_with_recall_and_invalid_recall_is_rejected():
    assert (
        Search(similarity_percent=100).trees()
        < Search(recall=0.9).trees()
        < Search(recall=0.9999).trees()
    )
    with pytest.raises(ValueError):
        Search(recall=1)


def test_permuted_chain_is_rooted_at_its_smallest_node():
    chain = np.random.default_rng(0).permutation(1000) + 5
    nodes, roots = compute_spanning_edges(
        np.append(chain[:-1], 2), np.append(chain[1:], 1)
    )
    assert Counter(roots.tolist()) == {5: 1000, 1: 2} and len(nodes) == 1002


def test_overlapping_star_graphs_form_one_component_without_broadcast(
    spark, no_broadcast
):
    isolated_star = [(1, 0), (2, 0), (2, 0)]
    nested_stars = [(12, 11), (11, 10)]
    chained_stars = [
        (hub + offset, hub) for hub in range(100, 112, 2) for offset in (-1, 1)
    ]
    edges = spark.createDataFrame(
        isolated_star + nested_stars + chained_stars, "a long, b long"
    )
    with scratch_tables() as store:
        groups = (
            find_linked_components(store(edges, "links"), store)
            .toPandas()
            .groupby("component")
            .set_id
        )
    assert sorted(sorted(members) for _, members in groups) == [
        [0, 1, 2],
        [10, 11, 12],
        list(range(99, 112)),
    ]
