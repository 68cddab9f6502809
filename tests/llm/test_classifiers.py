"""Tests for the quality and toxicity models, evaluated on labels not used in training."""

import numpy as np
import pandas as pd
import pytest

from readerpulse.llm import queries
from readerpulse.llm.learning import (
    SampleLimits,
    sampling_columns,
    draw_sample,
    fetch_sample,
    sigmoid,
)
from readerpulse.llm.quality import fit_label_model
from readerpulse.llm.toxicity import (
    fit_toxicity_model,
    compute_risk_gradients,
    score_toxicity,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, labels, generate_text

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grxblat", "zzyfnik", "quorthg"]


def with_labels(result, data_dir):
    return result.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == (true_labels > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (true_labels > 0)
    )


def test_weakly_supervised_quality_model_matches_ground_truth(spark, large_sample_dir):
    scored = with_labels(
        queries.quality_scores(spark, large_sample_dir), large_sample_dir
    )
    assert scored.quality_score.between(0, 1).all()
    assert scored.keep[scored.quality == 1].mean() > 0.99
    assert scored.keep[scored.quality == 0].mean() < 0.03


def test_detects_toxicity_in_held_out_documents(spark, large_sample_dir):
    scored = with_labels(
        queries.toxicity_scores(spark, large_sample_dir), large_sample_dir
    ).query("held_out")
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert scored.predicted[scored.toxic == 1].mean() > 0.75
    assert scored.predicted[scored.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    original_labels = queries.read_table(spark, sample_dir, "labels").withColumn(
        "held_out", queries.is_held_out()
    )
    original_labels.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert to_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(queries.toxicity_scores(spark, sample_dir))


def test_detects_unlabelled_toxicity_from_positive_labels_and_prior(spark):
    rows = [
        (n, generate_text(n, 40) + f" {TOXIC_WORDS[n % 3]}" * (n % 5 == 0))
        for n in range(1000)
    ]
    docs = documents(spark, rows)
    positive_labels = labels(spark, [(n, 1) for n in range(0, 300, 5)] * 2)
    model = fit_toxicity_model(docs, positive_labels, toxic_share=0.2)
    edge_cases = [
        (1000, f"{generate_text('padding', 100_000)} {TOXIC_WORDS[0].upper()}S!"),
        (1001, None),
        (1002, ""),
    ]
    scored = score_toxicity(documents(spark, rows + edge_cases), model)
    assert to_sorted_tuples(scored.where("is_toxic"), "doc_id") == [
        (n,) for n in range(0, 1001, 5)
    ]


def test_model_trained_on_all_positive_corpus_does_not_flag_unrelated_text(spark):
    model = fit_toxicity_model(
        documents(spark, enumerate(TOXIC_WORDS)),
        labels(spark, [(0, 1), (1, 1), (2, 1)]),
    )
    assert (
        to_sorted_tuples(
            score_toxicity(documents(spark, [(5, generate_text(5)), (6, None)]), model),
            "is_toxic",
        )
        == [(False,)] * 2
    )


@pytest.mark.parametrize("prior", [0.1, 0.95])
def test_risk_gradients_match_finite_differences_with_and_without_non_negative_correction(
    prior,
):
    is_positive = np.arange(12) < 4
    margins = np.random.default_rng(1).normal(np.where(is_positive, 1.5, -1))

    def compute_risk(logits):
        negative_risk = (
            sigmoid(logits[~is_positive]).mean()
            - prior * sigmoid(logits[is_positive]).mean()
        )
        assert (negative_risk < 0) == (prior > 0.5)
        return prior * sigmoid(-logits[is_positive]).mean() + max(0, negative_risk)

    numerical_gradients = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert compute_risk_gradients(
        margins, is_positive, ~is_positive, prior
    ) == pytest.approx(numerical_gradients, abs=1e-7)


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(10, 10**6), 10), (SampleLimits(1000, 75), 7)]
)
def test_sample_respects_both_limits_with_duplicate_documents(spark, bound, size):
    docs = documents(spark, [(n, f"{n % 300:010d}") for n in range(3000)])
    assert (
        len(
            fetch_sample(
                docs, draw_sample(docs.select(*sampling_columns()).distinct(), bound)
            )
        )
        == size
    )
