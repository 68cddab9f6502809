import random
from collections import Counter

import numpy as np
import pytest

from readerpulse.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from readerpulse.llm.tokens import Ragged
from readerpulse.llm.window_network import WindowNetwork
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, words


def generate_phrases(seed, count=200):
    """Generate a token sequence by sampling from six fixed three-word phrases."""
    return [
        f"{prefix}{phrase_id}"
        for phrase_id in random.Random(seed).choices(range(6), k=count)
        for prefix in "abc"
    ]


def test_context_windows_are_bidirectional_and_exclude_target_and_other_documents():
    windows = WindowNetwork(inputs=10, classes=2).windows(
        Ragged(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    )
    assert windows.tolist() == [[9, 9, 2, 3], [9, 1, 3, 9], [1, 2, 9, 9], [9, 9, 9, 9]]


def test_gradient_matches_finite_differences_and_probabilities_sum_to_one():
    network = WindowNetwork(inputs=5, classes=3, embedding=2, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(3))))
    windows = rng.integers(5, size=(7, 4))
    targets = rng.integers(3, size=7)

    def loss(params):
        return -network.log_probabilities(params, windows, targets).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, windows, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    assert sum(
        np.exp(network.log_probabilities(weights, windows, np.full(7, n)))
        for n in range(3)
    ) == pytest.approx(1)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    model = fit_masked_model(
        documents(spark, [(n, " ".join(generate_phrases(n))) for n in range(600)])
    )
    held_out = generate_phrases("held out")
    texts = [
        held_out,
        random.Random(0).sample(held_out, len(held_out)),
        ["unknown"] * 10,
    ]
    scored = score_pseudo_likelihood(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    (_, held_out_ppl), (_, shuffled_ppl), (_, unknown_ppl) = to_sorted_tuples(
        scored, "doc_id", "pseudo_perplexity"
    )
    # With left context only, the best possible perplexity would be the cube root of six, 1.82.
    assert held_out_ppl < 1.2 and shuffled_ppl > 18 and unknown_ppl > 18


def test_untrained_model_matches_unigram_scores_including_joined_rare_words(
    spark, no_broadcast
):
    texts = [words(n % 40, 60) for n in range(50)]
    docs = documents(spark, [(n % 45, " ".join(texts[n % 45])) for n in range(50)])
    counts = Counter(word for n in range(50) for word in texts[n % 45])
    model = fit_masked_model(docs, common_words=20, turns=0)
    for doc_id, score in to_sorted_tuples(
        score_pseudo_likelihood(docs, model), "doc_id", "pseudo_log_likelihood"
    ):
        assert score == pytest.approx(
            sum(np.log(counts[word] / 3001) for word in texts[doc_id]), rel=1e-5
        )
