"""Weakly supervised text quality classifier that requires no manual labels.

Overlapping heuristic labelling functions vote on each text. Expectation-maximisation estimates their accuracies from
their agreement (Dawid and Skene, 1979), and the posterior labels train a linear classifier on hashed features.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.columns import text_or_empty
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
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    hash_words,
    mix64,
    hash_shingles,
    iter_batch_slices,
    text_bytes,
)
from readerpulse.storage.scratch import materialized

# SQL predicates over the `text_statistics` columns: true votes high quality, false votes low quality, null abstains.
LABELLING_FUNCTIONS = {
    "long_enough": "CASE WHEN n_words >= 50 THEN true WHEN n_words < 3 THEN false END",
    "mostly_letters": "CASE WHEN letters >= 0.8 THEN true WHEN letters + digits < 0.75 THEN false END",
    "few_symbols": "symbols < 0.08",
    "few_capitals": "if(n_words >= 5, capitals < 0.5, null)",
    "few_digits": "if(n_words >= 15, digits < 0.4, null)",
    "has_sentences": "if(n_words >= 50, sentence_ends BETWEEN 0.005 AND 0.5, null)",
    "words_are_plain": "plain_words >= 0.7",
    "no_dominant_word": "if(n_words >= 15, top_word < 0.3, null)",
    "no_stutter": "if(n_words >= 5, stutter < 0.4, null)",
    "varied_words": "if(n_words >= 15, distinct_words * sqrt(n_words) >= 2, null)",
    "few_repeated_phrases": "if(n_words >= 15, repeated_phrases < 0.6, null)",
}
STATISTICS = (
    "n_words",
    "letters",
    "symbols",
    "capitals",
    "digits",
    "sentence_ends",
    "plain_words",
    "top_word",
    "stutter",
    "distinct_words",
    "repeated_phrases",
)

# N labelling functions yield up to 3**N vote patterns, which must stay few enough to collect to the driver.
MAX_LABELLING_FUNCTIONS = 12
FEATURE_BUCKETS = 1 << 18

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(whitespace, _SPACE),
    **dict.fromkeys(ascii_lowercase, _LOWER),
    **dict.fromkeys(ascii_uppercase, _UPPER),
    **dict.fromkeys(digits, _DIGIT),
    **dict.fromkeys(".?", _STOP),
    **dict.fromkeys(",;:'\"()-", _PAUSE),
}
_BYTE_CHAR_CLASSES = bytes(
    _LOWER if byte > 127 else _ASCII_CHAR_CLASSES.get(chr(byte), _SYMBOL)
    for byte in range(256)
)


@dataclass(frozen=True)
class LabelModel:
    """The high-quality class prior and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each row of votes (1, -1, or 0 to abstain)."""
        pos_llr = np.log(self.right_on_good / (1 - self.right_on_bad))
        neg_llr = np.log(self.right_on_bad / (1 - self.right_on_good))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes > 0) @ pos_llr
            - (votes < 0) @ neg_llr
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, has_words = _extract_features(texts)
        return sigmoid(features.times(self.weights)) * has_words


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, str] = LABELLING_FUNCTIONS,
    sample_limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Estimate labelling function accuracies on all distinct texts, then train the scorer on a bounded sample.

    Texts are deduplicated regardless of document ID. An empty corpus yields a model that scores every text 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Give 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    votes = F.array(
        *(F.expr(f"coalesce(2 * int({rule}) - 1, 0)") for rule in labellers.values())
    )
    votes_df = (
        text_statistics(docs)
        .select("text_hash", "text_bytes", votes.alias("votes"))
        .distinct()
    )
    with materialized(votes_df, "votes") as materialized_df:
        patterns = materialized_df.groupBy("votes").count().orderBy("votes").toArrow()
        examples = fetch_sample(docs, draw_sample(materialized_df, sample_limits))

    def to_matrix(column: pa.Array) -> np.ndarray:
        return np.array(column.to_pylist(), int).reshape(-1, len(labellers))

    label_model = fit_label_model(
        to_matrix(patterns["votes"]), patterns["count"].to_numpy()
    )
    return QualityModel(
        label_model,
        _fit_scorer(
            examples["text"], label_model.posterior(to_matrix(examples["votes"]))
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``keep`` flag for scores at or above ``threshold``.

    The score depends only on the full text, so duplicates score the same. Null texts and texts with no words score 0.
    """
    scored_df = docs.withColumn("quality_score", score_text_column(model.scores))
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute each row's text hash, size and ``STATISTICS``. Ratios are per non-whitespace byte or per word."""

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"]):
                encoded = text_bytes(batch["text"][chunk])
                stats = _compute_statistics(
                    encoded, hash_words(encoded, WHITESPACE_SPLIT_TABLE)
                )
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in ("text_hash", "text_bytes")}
                    | stats
                )

    schema = ", ".join(
        ["text_hash long", "text_bytes int", *(f"{name} double" for name in STATISTICS)]
    )
    return docs.select(text_or_empty().alias("text"), *sampling_columns()).mapInArrow(
        compute_batch_statistics, schema
    )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their counts.

    Texts with any negative vote are initialised as likely low quality, and each labelling function gets pseudocounts
    of two correct votes and one incorrect. This breaks the symmetry between the two classes.
    """
    posterior = 0.2 ** (patterns < 0).sum(axis=1)
    for _ in range(max_steps):
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
        model = LabelModel(
            good_share=(pos_counts.sum() + 1) / (counts.sum() + 2),
            right_on_good=(pos_counts @ (patterns > 0) + 2)
            / (pos_counts @ (patterns != 0) + 3),
            right_on_bad=(neg_counts @ (patterns < 0) + 2)
            / (neg_counts @ (patterns != 0) + 3),
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, prev_posterior, atol=1e-7):
            break
    return model


def _fit_scorer(
    texts: pa.Array, soft_labels: np.ndarray, steps: int = 80, l2_penalty: float = 1e-4
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights."""
    weights = np.zeros(FEATURE_BUCKETS)
    if len(texts):
        features = SparseRows.chain(
            [_extract_features(texts[chunk])[0] for chunk in iter_batch_slices(texts)]
        )
        optimiser = Adam(weights, rate=0.1, floor=1e-4)
        for _ in range(steps):
            errors = (sigmoid(features.times(weights)) - soft_labels) / len(soft_labels)
            optimiser.step(
                features.gradient(errors, FEATURE_BUCKETS) + l2_penalty * weights
            )
    return weights


def _compute_statistics(encoded: Ragged, words: Ragged) -> dict[str, np.ndarray]:
    classes = np.frombuffer(
        encoded.values.tobytes().translate(_BYTE_CHAR_CLASSES), np.uint8
    )
    class_counts = [
        np.add.reduceat(classes == i, encoded.offsets[:-1], dtype=np.int32)
        for i in range(_SYMBOL + 1)
    ]
    non_space_bytes = np.maximum(encoded.lengths() - class_counts[_SPACE], 1)
    n_words = np.maximum(words.lengths(), 1)

    vocabulary, counts = words.counted()
    top_word_count = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_count, vocabulary.owners(), counts)
    repeats_previous = np.append(
        np.diff(words.values, prepend=np.uint64(0)) == 0, False
    )
    repeats_previous[words.offsets] = False
    trigrams = hash_shingles(words, 3)
    return {
        "n_words": words.lengths().astype(float),
        "letters": (class_counts[_LOWER] + class_counts[_UPPER]) / non_space_bytes,
        "symbols": class_counts[_SYMBOL] / non_space_bytes,
        "capitals": class_counts[_UPPER] / non_space_bytes,
        "digits": class_counts[_DIGIT] / non_space_bytes,
        "sentence_ends": class_counts[_STOP] / n_words,
        "plain_words": hash_words(encoded, PUNCTUATION_SPLIT_TABLE).lengths() / n_words,
        "top_word": top_word_count / n_words,
        "stutter": words.sums(repeats_previous[:-1]) / n_words,
        "distinct_words": vocabulary.lengths() / n_words,
        "repeated_phrases": (trigrams.lengths() - trigrams.distinct().lengths())
        / n_words,
    }


def _extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return hashed features and a mask of the texts that contain words.

    Features are words, weighted by the square root of their relative frequency, and one-hot binned text statistics.
    """
    encoded = text_bytes(texts)
    words = hash_words(encoded, WHITESPACE_SPLIT_TABLE)
    vocabulary, counts = words.counted()
    n_words, *ratios = _compute_statistics(encoded, words).values()
    bins = np.stack(
        [
            np.log2(n_words + 1),
            *(10 * np.sqrt(np.minimum(ratio, 1)) for ratio in ratios),
        ],
        axis=1,
    )
    bin_ids = bins.astype(np.uint64) + 100 * np.arange(
        1, bins.shape[1] + 1, dtype=np.uint64
    )

    insert_positions = np.repeat(vocabulary.offsets[:-1], bins.shape[1])
    feature_ids = np.insert(vocabulary.values, insert_positions, bin_ids.ravel())
    values = np.insert(
        np.sqrt(counts / n_words[vocabulary.owners()]), insert_positions, 1.0
    )
    offsets = vocabulary.offsets + bins.shape[1] * np.arange(len(texts) + 1)
    columns = Ragged((mix64(feature_ids) % FEATURE_BUCKETS).astype(np.int32), offsets)
    return SparseRows(columns, values.astype(np.float32)), n_words > 0
