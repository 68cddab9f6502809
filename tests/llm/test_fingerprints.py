from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from readerpulse.llm.fingerprints import fingerprint_documents, estimate_similarity
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 9, [1] * 6),
        ([1] * 6, [3] * 6),
        ([50, 1, 7, 2], [20, 4, 7, 0]),
        ([1, 0], [0, 1]),
        ([2] * 90, [1, 3] * 45),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(spark, first, second):
    def build_text(pair_id, weights):
        return " ".join(
            Counter(
                {
                    f"p{pair_id}w{word_id}": weight
                    for word_id, weight in enumerate(weights)
                }
            ).elements()
        )

    rows = [
        (pair_id, build_text(pair_id, weights), side)
        for pair_id in range(200)
        for side, weights in (("a", first), ("b", second))
    ]
    pairs = fingerprint_documents(documents(spark, rows)).groupBy("doc_id")
    collision_rates = to_sorted_tuples(
        pairs.agg(
            estimate_similarity(F.min("fingerprint"), F.max("fingerprint")).alias(
                "rate"
            )
        ),
        "rate",
    )
    similarity = sum(map(min, first, second)) / (
        sum(first) + sum(second) - sum(map(min, first, second))
    )
    assert np.mean(collision_rates) == pytest.approx(similarity, abs=0.02)
    assert np.var(collision_rates) == pytest.approx(
        similarity * (1 - similarity) / 32, abs=0.003
    )


def test_pruning_samples_does_not_change_fingerprints(spark, monkeypatch):
    docs = documents(spark, [(n, generate_text(n, 30 * n)) for n in range(1, 100)])
    with_pruning = to_sorted_tuples(fingerprint_documents(docs))
    monkeypatch.setattr("readerpulse.llm.fingerprints._OUT_OF_REACH", 1e30)
    assert to_sorted_tuples(fingerprint_documents(docs)) == with_pruning


def test_fingerprints_depend_only_on_bag_of_words_and_use_no_python_udfs(spark, capsys):
    rows = [(1, "a b, B"), (2, "b\nb A."), (3, None), (4, "?!"), (4, "?!"), (5, "c")]
    result = fingerprint_documents(documents(spark, rows))
    fingerprints = [
        fingerprint
        for _, fingerprint in to_sorted_tuples(result, "doc_id", "fingerprint")
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[2] == fingerprints[3]
        and len(set(fingerprints)) == 3
        and len(fingerprints) == 5
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out
