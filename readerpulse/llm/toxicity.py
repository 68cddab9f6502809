"""Toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are required: the negative-class risk is estimated as the risk on unlabelled text minus the
prior-weighted contribution of the positives, clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.learning import (
    Adam,
    SampleLimits,
    SparseRows,
    sampling_columns,
    draw_sample,
    fetch_sample,
    score_text_column,
    sigmoid,
)
from readerpulse.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    Lexicon,
    Ragged,
    hash_words,
    iter_batch_slices,
    text_bytes,
)
from readerpulse.operators.joins import broadcast_if_small
from readerpulse.storage.scratch import materialized

# Byte lengths of the word prefixes used as stems, so that variants of a toxic word also match.
STEM_BYTES = (4, 6)

# Cap the intercept so that a text with no toxic terms is classified as non-toxic regardless of the class prior.
_MAX_INTERCEPT = -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over term-presence features. ``weights`` holds one weight per term, followed by the intercept."""

    terms: Lexicon
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_presence_matrix(texts, self.terms).times(self.weights)
            + self.weights[-1]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    toxic_share: float | None = None,
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on two bounded samples: texts marked 1 in ``labels`` (doc_id, toxic), and all texts.

    ``toxic_share`` is the class prior. If omitted, it is estimated from the labelled texts, which are assumed to be a
    random sample; this is the only use of 0 labels. With no 0 labels, it falls back to the fraction of the corpus
    labelled toxic, which biases the model towards false negatives.

    Duplicate texts count once and are toxic if any copy is labelled toxic. Null labels and labels with a null or
    unknown ID are ignored. With no positive examples, the model classifies every text as non-toxic.
    """
    if toxic_share is not None and not 0 <= toxic_share < 1:
        raise ValueError("toxic_share must be at least 0 and below 1")
    doc_labels_df = broadcast_if_small(
        labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    joined_df = docs.select("doc_id", *sampling_columns()).join(
        doc_labels_df, "doc_id", "left"
    )
    deduped_df = joined_df.groupBy("text_hash", "text_bytes").agg(
        F.max("toxic").alias("toxic")
    )
    with materialized(deduped_df, "labelled") as texts_df:
        if toxic_share is None:
            n_pos, n_neg, n_total = texts_df.selectExpr(
                "count_if(toxic)", "count_if(NOT toxic)", "count(*)"
            ).first()
            toxic_share = n_pos / (n_pos + n_neg if n_neg else n_total + 1)
        positive = draw_sample(texts_df.where("toxic"), sample_limits).select(
            "text_hash", F.lit(True).alias("confirmed")
        )
        unlabelled = draw_sample(texts_df, sample_limits).select(
            "text_hash", F.lit(True).alias("unlabelled")
        )
        examples = fetch_sample(
            docs, positive.join(unlabelled, "text_hash", "full").fillna(False)
        )

    positive, unlabelled = (
        np.array(examples[name].to_pylist(), bool)
        for name in ("confirmed", "unlabelled")
    )
    if not (toxic_share and positive.any()):
        return ToxicityModel(Lexicon(np.empty(0, np.uint64)), np.array([-np.inf]))
    return fit_on_examples(examples["text"], positive, unlabelled, toxic_share)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and an ``is_toxic`` flag for scores at or above ``threshold``.

    The score depends only on the full text, so duplicates score the same. Null and empty texts get the same score as
    a text with no toxic terms, which is below 0.5.
    """
    scored_df = docs.withColumn("toxicity_score", score_text_column(model.scores))
    return scored_df.withColumn("is_toxic", F.col("toxicity_score") >= threshold)


def fit_on_examples(
    texts: pa.Array,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 600,
) -> ToxicityModel:
    """Minimise the non-negative PU risk. The ``positive`` and ``unlabelled`` masks select the samples and may overlap.

    Term weights are non-negative, so padding a toxic text with benign words cannot lower its score. A log penalty
    encourages sparsity, favouring a few terms that cover many examples over many terms that each cover one.
    """
    terms = Lexicon(
        _select_predictive_terms(
            texts.filter(positive), texts.filter(unlabelled), prior
        )
    )
    features = SparseRows.chain(
        [
            _build_presence_matrix(texts[chunk], terms)
            for chunk in iter_batch_slices(texts)
        ]
    )

    weights = np.append(np.zeros(len(terms)), np.log(prior / (1 - prior)))
    optimiser = Adam(weights, rate=0.05, floor=0.1 * prior / positive.sum())
    penalty = 0.08 * prior / positive.sum() ** 0.75
    for _ in range(steps):
        grads = compute_risk_gradients(
            features.times(weights) + weights[-1], positive, unlabelled, prior
        )
        optimiser.step(
            np.append(
                features.gradient(grads, len(terms)) + penalty / (1 + weights[:-1]),
                grads.sum(),
            )
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
        weights[-1] = min(weights[-1], _MAX_INTERCEPT)
    is_nonzero = weights[:-1] > 0
    return ToxicityModel(
        Lexicon(terms.entries[is_nonzero]), weights[np.append(is_nonzero, True)]
    )


def compute_risk_gradients(
    margins: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of ``prior * P(+) + max(0, U(-) - prior * P(-))`` with respect to each margin.

    P and U are mean sigmoid losses over the positive and unlabelled samples, with a toxic (+) or non-toxic (-) target.
    """
    pos_weights = prior * positive / positive.sum()
    neg_weights = unlabelled / unlabelled.sum() - pos_weights
    probability = sigmoid(margins)
    neg_risk = neg_weights @ probability
    return (
        ((neg_risk > 0) * neg_weights - pos_weights) * probability * (1 - probability)
    )


def _extract_terms(texts: pa.Array) -> Ragged:
    """Return each text's distinct word and stem hashes, plus an indicator term for each one that occurs repeatedly."""
    encoded = text_bytes(texts)
    words = hash_words(encoded, PUNCTUATION_SPLIT_TABLE)
    stems = [
        hash_words(encoded, PUNCTUATION_SPLIT_TABLE, size).values + size
        for size in STEM_BYTES
    ]
    terms, counts = Ragged(
        np.stack([words.values, *stems], axis=1).ravel(),
        words.offsets * (1 + len(stems)),
    ).counted()
    with_repeat_terms = Ragged(
        np.stack([terms.values, ~terms.values], axis=1).ravel(), 2 * terms.offsets
    )
    return with_repeat_terms.where((counts[:, None] > (0, 1)).ravel())


def _build_presence_matrix(texts: pa.Array, terms: Lexicon) -> SparseRows:
    text_terms = _extract_terms(texts)
    term_ids = terms.numbers(text_terms.values)
    columns = Ragged(term_ids, text_terms.offsets).where(term_ids < len(terms))
    return SparseRows(columns, np.ones(len(columns.values)))


def _select_predictive_terms(
    positive: pa.Array, unlabelled: pa.Array, prior: float
) -> np.ndarray:
    """Select terms that occur in multiple positive examples and have a high P(toxic | term) under Bayes' rule."""
    pos_terms = np.concatenate(
        [
            _extract_terms(positive[chunk]).values
            for chunk in iter_batch_slices(positive)
        ]
    )
    candidates, pos_counts = np.unique(pos_terms, return_counts=True)
    has_min_support = pos_counts >= min(2, len(positive))
    terms = Lexicon(candidates[has_min_support])
    matches = (
        _build_presence_matrix(unlabelled[chunk], terms).columns.values
        for chunk in iter_batch_slices(unlabelled)
    )
    unlabelled_counts = sum(
        np.bincount(term_ids, minlength=len(terms)) for term_ids in matches
    )
    expected_toxic = (
        prior * len(unlabelled) * pos_counts[has_min_support] / len(positive)
    )
    return terms.entries[expected_toxic >= (1 + prior) / 2 * unlabelled_counts]
