"""Scoring documents by masked pseudo-likelihood: the sum of each word's log-probability given both its sides.

A word's probability is that of its frequency class, from a window network, times its share of the class, from exact
corpus counts. The counts stay in a table that grows with the corpus: tasks hold the commonest words, and all others
are looked up by a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.columns import row_key, text_or_empty, join_annotations
from readerpulse.llm.learning import Adam
from readerpulse.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    Lexicon,
    Ragged,
    hash_words,
    iter_batch_slices,
    text_bytes,
)
from readerpulse.llm.window_network import WindowNetwork
from readerpulse.operators.joins import lookup_join
from readerpulse.storage.scratch import materialize, materialized

_MINIBATCH_WORDS = 2048
_WEIGHTS_PER_BLOCK = 0.01  # Adam learning rate.
_BLOCK_WEIGHTS = 1024


class Vocabulary(NamedTuple):
    """Network input id, frequency class and within-class log-probability of each common word.

    The last entry covers all out-of-vocabulary words and holds the log-probability of a single occurrence.
    """

    common: Lexicon
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    word_counts: DataFrame
    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray


def fit_masked_model(
    docs: DataFrame,
    radius: int = 2,
    n_classes: int = 48,
    embedded_words: int = 4096,
    common_words: int = 1 << 18,
    turns: int = 3,
) -> MaskedModel:
    """Count all words, then train the network for one epoch over the corpus.

    Rows are split by hash into ``turns`` rounds. In each round, every task trains a copy of the weights on its
    partition, and the copies are averaged, weighted by word count, so the result depends slightly on partitioning.
    Null texts are treated as empty. An empty corpus gives a model that maps every word to the same unknown token.
    """
    texts = docs.select(
        F.pmod(F.xxhash64(row_key()), F.lit(turns)).alias("turn"),
        text_or_empty().alias("text"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    vocabulary, class_priors = _build_vocabulary(
        word_counts, n_classes, embedded_words, common_words
    )

    network = WindowNetwork(int(vocabulary.inputs.max()) + 2, len(class_priors), radius)
    weights = network.initial_weights(class_priors)
    for round_index in range(turns):
        weights = _train_round(
            texts.where(F.col("turn") == round_index), vocabulary, network, weights
        )
    return MaskedModel(word_counts, vocabulary, network, weights)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` (natural logarithm) and ``pseudo_perplexity`` (per word).

    Words are split on ASCII punctuation and whitespace, with A-Z lowercased. Unseen words are given a count
    of 1. A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. Each row is
    scored on its own text, even if its id is null or duplicated.
    """
    partial_scores = _compute_partial_scores(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with materialized(partial_scores, "scores") as scores:
        # Partial scores assume a count of 1 for each rare word, so only higher counts need a correction.
        repeated_words = model.word_counts.where("count > 1")
        rare_words = scores.select("row", F.explode("rare_words").alias("word"))
        corrections = lookup_join(
            rare_words, repeated_words, ["word"], spread_by=["row"]
        ).selectExpr("row", "ln(count) AS part")
        corrected_scores = (
            scores.select("row", "part")
            .union(corrections)
            .groupBy("row")
            .agg(F.sum("part").alias("sum"))
        )
        totals = scores.selectExpr("row", "row_key", "n_tokens AS n").join(
            corrected_scores, "row"
        )
        annotations = materialize(
            totals.drop("row").dropDuplicates(["row_key"]), "likelihoods"
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        perplexity = F.exp(-F.try_divide(annotation["sum"], annotation["n"]))
        return {
            "n_tokens": annotation["n"],
            "pseudo_log_likelihood": annotation["sum"],
            "pseudo_perplexity": perplexity,
        }

    return join_annotations(docs, annotations, build_output_columns)


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_words(text_bytes(texts), PUNCTUATION_SPLIT_TABLE)
    return Ragged(words.values.view(np.int64), words.offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_slices = list(iter_batch_slices(batch["text"]))
        for start in range(0, len(batch_slices), 16):
            words = np.concatenate(
                [
                    _tokenize(batch["text"][batch_slice]).values
                    for batch_slice in batch_slices[start : start + 16]
                ]
            )
            yield pa.record_batch(
                [*np.unique(words, return_counts=True)], ["word", "count"]
            )


def _build_vocabulary(
    word_counts: DataFrame, n_classes: int, embedded_words: int, common_words: int
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and class priors, using roughly equal-frequency classes plus an out-of-vocabulary class."""
    # Select words by frequency bucket so that no single task has to rank the whole table.
    bucket = F.floor(16 * F.log2("count")).alias("band")
    histogram = word_counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    bucket_ids, bucket_sizes, occurrences = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    common_word_counts = word_counts.where(
        bucket.isin(bucket_ids[np.cumsum(bucket_sizes) <= common_words].tolist())
    )
    top_words = common_word_counts.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = top_words["count"].to_numpy()
    oov_count = occurrences.sum() - counts.sum() + 1
    scaled_quantiles = (
        (np.cumsum(counts) - counts) / max(counts.sum(), 1) * (n_classes - 1)
    )
    class_ids = np.unique(
        np.append(scaled_quantiles.astype(int), n_classes), return_inverse=True
    )[1]
    class_counts = np.bincount(class_ids, np.append(counts, oov_count))

    # Words without their own embedding use the embedding of their class.
    embedded_words = min(embedded_words, len(counts))
    input_ids = np.append(
        np.arange(embedded_words), embedded_words + class_ids[embedded_words:]
    )
    within_class_log_probs = np.log(np.append(counts, 1) / class_counts[class_ids])
    return (
        Vocabulary(
            Lexicon(top_words["word"].to_numpy()),
            input_ids,
            class_ids,
            within_class_log_probs,
        ),
        class_counts / class_counts.sum(),
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    initial_weights: np.ndarray,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimiser = Adam(initial_weights.copy(), _WEIGHTS_PER_BLOCK, floor=1e-4)
        rng = np.random.default_rng(0)
        n_words = 0
        for words in (
            _tokenize(batch["text"][batch_slice])
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            word_ids = vocabulary.common.numbers(words.values)
            windows = network.windows(
                Ragged(vocabulary.inputs[word_ids], words.offsets)
            )
            permutation = rng.permutation(len(word_ids))
            windows = windows.take(permutation, axis=0)
            targets = vocabulary.classes[word_ids][permutation]
            for minibatch in _minibatch_slices(len(targets)):
                optimiser.step(
                    network.gradient(
                        optimiser.weights, windows[minibatch], targets[minibatch]
                    )
                )
            n_words += len(targets)
        if n_words:
            block_starts = range(0, len(initial_weights), _BLOCK_WEIGHTS)
            blocks = [
                optimiser.weights[start : start + _BLOCK_WEIGHTS].tobytes()
                for start in block_starts
            ]
            yield pa.record_batch(
                {
                    "first": block_starts,
                    "words": [n_words] * len(blocks),
                    "weights": blocks,
                }
            )

    def average_weights(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_words = 0.0, 0
        for local_block in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += local_block["words"] * np.frombuffer(
                local_block["weights"], np.float32
            ).astype(float)
            n_words += local_block["words"]
        yield pa.record_batch(
            {
                "first": [key[0].as_py()],
                "weights": [(weighted_sum / n_words).astype(np.float32).tobytes()],
            }
        )

    partition_weights = texts.select("text").mapInArrow(
        train_partition, "first long, words long, weights binary"
    )
    blocks = sorted(
        partition_weights.groupBy("first")
        .applyInArrow(average_weights, "first long, weights binary")
        .collect()
    )
    return (
        np.frombuffer(b"".join(block.weights for block in blocks), np.float32)
        if blocks
        else initial_weights
    )


def _compute_partial_scores(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each row's partial score (``part``) and the ``rare_words`` whose counts still need a lookup."""
    vocabulary = model.vocabulary
    network = model.network
    weights = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            words = _tokenize(rows["text"])
            word_ids = vocabulary.common.numbers(words.values)
            windows = network.windows(
                Ragged(vocabulary.inputs[word_ids], words.offsets)
            )
            scores = vocabulary.log_shares[word_ids]
            targets = vocabulary.classes[word_ids]
            for minibatch in _minibatch_slices(len(targets)):
                scores[minibatch] += network.log_probabilities(
                    weights, windows[minibatch], targets[minibatch]
                )
            rare_words = words.where(word_ids == len(vocabulary.common)).to_arrow()
            columns = [rows["row_key"], words.lengths(), words.sums(scores), rare_words]
            yield pa.record_batch(
                columns, ["row_key", "n_tokens", "part", "rare_words"]
            )

    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    schema = f"{texts.drop('text').schema.toDDL()}, n_tokens long, part double, rare_words array<long>"
    return texts.mapInArrow(score_partition, schema)


def _minibatch_slices(n_words: int) -> Iterator[slice]:
    return (
        slice(start, start + _MINIBATCH_WORDS)
        for start in range(0, n_words, _MINIBATCH_WORDS)
    )
