"""Shared utilities for the NumPy models: bounded training samples, sparse rows, an optimiser and batch scoring."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.columns import text_or_empty
from readerpulse.llm.tokens import Ragged, iter_batch_slices


class SampleLimits(NamedTuple):
    """Maximum number of distinct texts and total UTF-8 bytes in a training sample."""

    texts: int = 20_000
    bytes: int = 24 * 2**20


class SparseRows(NamedTuple):
    """Sparse feature matrix with one row per text, stored as non-zero column indices and their values."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def chain(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        return cls(
            Ragged.chain([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.columns.sums(weights[self.columns.values] * self.values)

    def gradient(self, row_gradients: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            np.repeat(row_gradients, self.columns.lengths()) * self.values,
            n_features,
        )


class Adam:
    """Adam optimiser with per-weight step sizes (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: np.ndarray, rate: float, floor: float = 1e-8) -> None:
        self.weights = weights
        self.rate = rate
        self.floor = floor
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + self.floor)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sampling_columns() -> list[Column]:
    """Return the ``text_hash`` and ``text_bytes`` columns used to draw a sample without shuffling any text."""
    return [
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.octet_length(text_or_empty()).alias("text_bytes"),
    ]


def draw_sample(text_metadata: DataFrame, limits: SampleLimits) -> DataFrame:
    """Select the rows with the smallest hashes, up to ``limits``, from materialized metadata of distinct texts."""
    fraction = min(1.0, (2 * limits.texts + 100) / max(text_metadata.count(), 1))
    candidates = text_metadata.where(
        (F.col("text_hash") <= (2 * fraction - 1) * 2.0**63)
        & (F.col("text_bytes") <= limits.bytes)
    )
    sample = candidates.orderBy("text_hash").limit(limits.texts)
    within_byte_limit = (
        F.sum("text_bytes").over(Window.orderBy("text_hash")) <= limits.bytes
    )
    return sample.withColumn("fits", within_byte_limit).where("fits").drop("fits")


def fetch_sample(docs: DataFrame, sample: DataFrame) -> pa.RecordBatch:
    """Collect a bounded sample and its ``text`` to the driver, deduplicated and sorted by ``text_hash``."""
    texts = docs.select(text_or_empty().alias("text"), sampling_columns()[0])
    sample_table = (
        texts.join(F.broadcast(sample), "text_hash")
        .dropDuplicates(["text_hash"])
        .toArrow()
        .sort_by("text_hash")
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sample_table.columns],
        sample_table.column_names,
    )


def score_text_column(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score the ``text`` column by applying ``score_fn`` to small batches of texts."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        score_fn(texts[batch_slice])
                        for batch_slice in iter_batch_slices(texts)
                    ),
                ]
            )
        )

    return score_texts(text_or_empty())
