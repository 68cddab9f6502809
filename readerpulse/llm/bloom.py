"""A pair of Bloom filters that separates unique hashes from possible duplicates.

Each hash sets four bits in one 64-bit word. A bit is set in the seen-twice filter if the seen-once filter already has
it, so two pairs merge as ``twice = twice_a | twice_b | (once_a & once_b)`` with no false negatives. The filters
scale with the number of hashes and are sharded so that no machine holds an entire filter.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.tokens import mix64
from readerpulse.storage.scratch import materialized

WORDS_PER_SHARD = 1 << 16
NUM_HASH_FUNCTIONS = 4

# Per-task filters are sparse, so a task emits only their non-zero words, flushing after this many hashes.
_HASHES_PER_FLUSH = 1 << 21
_FILTER_WORD_DTYPE = np.dtype([("place", "<u2"), ("once", "<u8"), ("twice", "<u8")])


def find_duplicate_candidates(
    df: DataFrame, hash_col: Column, bits_per_hash: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the rows of a materialized table whose 64-bit hash is duplicated, plus some false positives.

    Only the seen-twice filter is broadcast. It is folded to a size that fits its contents, capped at
    ``max_broadcast_bytes``. An undersized filter adds false positives but never false negatives.
    """
    num_shards = max(1, ceil(df.count() * bits_per_hash / (64 * WORDS_PER_SHARD)))
    num_words = num_shards * WORDS_PER_SHARD
    partition_filters = df.select(hash_col).mapInArrow(
        lambda batches: _build_partition_filters(batches, num_words),
        "shard long, words binary",
    )
    merged_filter = partition_filters.groupBy("shard").applyInArrow(
        _merge_shard_filters, "word long, bits long"
    )
    with materialized(merged_filter, "twice-seen") as seen_twice:
        folded_filter = np.zeros(
            max(1, min(2 * seen_twice.count(), max_broadcast_bytes // 8)), np.uint64
        )
        nonzero_words = (
            seen_twice.groupBy((F.col("word") % len(folded_filter)).alias("word"))
            .agg(F.bit_or("bits"))
            .toArrow()
        )
    folded_filter[nonzero_words[0].to_numpy()] = (
        nonzero_words[1].to_numpy().view(np.uint64)
    )
    broadcast_filter = df.sparkSession.sparkContext.broadcast(folded_filter)

    @F.arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_indices, masks = _locate_bits(hashes.to_numpy(), num_words)
        return pa.array(
            broadcast_filter.value[word_indices % len(broadcast_filter.value)] & masks
            == masks
        )

    return df.where(might_be_duplicate(hash_col))


def _locate_bits(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask, with one bit set in each 16-bit lane of the word."""
    hashes = hashes.view(np.uint64)
    mixed_hashes = mix64(hashes)
    masks = sum(
        np.uint64(1 << 16 * lane) << (mixed_hashes >> 4 * lane & 15)
        for lane in range(NUM_HASH_FUNCTIONS)
    )
    return (hashes % num_words).astype(np.int64), masks


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], num_words: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        if sum(map(len, buffer)) >= _HASHES_PER_FLUSH:
            yield _build_filter_pair(np.concatenate(buffer), num_words)
            buffer = []
    if buffer:
        yield _build_filter_pair(np.concatenate(buffer), num_words)


def _build_filter_pair(hashes: np.ndarray, num_words: int) -> pa.RecordBatch:
    """Build both filters for ``hashes`` and return their non-zero words, one row per shard."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    word_indices, masks = _locate_bits(unique_hashes, num_words)
    used_words, slots = np.unique(word_indices, return_inverse=True)
    filters = np.zeros(len(used_words), _FILTER_WORD_DTYPE)
    filters["place"] = used_words % WORDS_PER_SHARD
    pending = np.arange(len(unique_hashes))
    while len(pending):
        # Insert one hash per word in each pass, so colliding updates do not overwrite each other.
        first_per_word = np.unique(slots[pending], return_index=True)[1]
        current = pending[first_per_word]
        pending = np.delete(pending, first_per_word)
        _merge_filter_pair(
            filters,
            slots[current],
            masks[current],
            masks[current] * (counts[current] > 1),
        )
    shard_ids, shard_starts = np.unique(
        used_words // WORDS_PER_SHARD, return_index=True
    )
    payloads = [
        filters[start:end].tobytes()
        for start, end in pairwise([*shard_starts, len(used_words)])
    ]
    return pa.record_batch(
        {"shard": shard_ids, "words": pa.array(payloads, pa.binary())}
    )


def _merge_filter_pair(
    filters: np.ndarray, indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> None:
    filters["twice"][indices] |= twice | (filters["once"][indices] & once)
    filters["once"][indices] |= once


def _merge_shard_filters(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge all tasks' filters for one shard, keeping the seen-twice words with enough bits set to match a hash."""
    filters = np.zeros(WORDS_PER_SHARD, _FILTER_WORD_DTYPE)
    for batch in batches:
        for payload in batch["words"].to_pylist():
            partial = np.frombuffer(payload, _FILTER_WORD_DTYPE)
            _merge_filter_pair(
                filters, partial["place"], partial["once"], partial["twice"]
            )
    indices = np.flatnonzero(np.bitwise_count(filters["twice"]) >= NUM_HASH_FUNCTIONS)
    yield pa.record_batch(
        {
            "word": key[0].as_py() * WORDS_PER_SHARD + indices,
            "bits": filters["twice"][indices].view(np.int64),
        }
    )
