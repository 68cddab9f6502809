"""Tokenise batches of texts into word and shingle hashes, stored as flat NumPy arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 1 << 20

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array with one row per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def chain(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([[0], *(array.lengths() for array in arrays)])
        return cls(
            np.concatenate([array.values for array in arrays]), np.cumsum(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        non_empty = self.lengths() > 0
        totals = np.zeros(len(non_empty))
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        return self.counted()[0]

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        return Ragged(values, self.offsets).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )


class Lexicon:
    """Maps distinct hashes to 0-based indices. Out-of-vocabulary hashes map to ``len(self)``."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self._index = pd.Index(entries)

    def __len__(self) -> int:
        return len(self.entries)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._index.get_indexer(hashes)
        return np.where(indices < 0, len(self), indices)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``SLICE_BYTES`` to limit memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes with a trailing newline. Nulls are treated as empty strings."""
    encoded = [
        (text or b"") + b"\n" for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return Ragged(
        np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])
    )


def hash_words(
    encoded: Ragged, split_table: bytes, stem_bytes: int | None = None
) -> Ragged:
    """Tokenise :func:`text_bytes` output using ``split_table`` and return a 64-bit hash per word.

    If ``stem_bytes`` is set, only that many leading bytes of each word are hashed.
    """
    padded = encoded.values.tobytes().translate(split_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(padded, np.uint8) != 32, prepend=False)
    )
    starts = boundaries[::2]
    sizes = (boundaries[1::2] - boundaries[::2]).clip(1, stem_bytes)

    # Hash each word in 8-byte blocks, mixing each block with its offset within the word.
    block_counts = (sizes + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    word_idx = np.repeat(np.arange(len(starts)), block_counts)
    byte_offset = (np.arange(len(word_idx)) - first_block[word_idx]) << 3
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    blocks = (
        uint64_view[starts[word_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offset, 8)]
    )
    hashes = np.add.reduceat(
        mix64(blocks + (byte_offset + 1).view(np.uint64) * _GOLDEN_GAMMA), first_block
    )
    return Ragged(
        hashes + sizes.view(np.uint64) * _GOLDEN_GAMMA,
        np.searchsorted(starts, encoded.offsets),
    )


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each window of ``shingle_size`` words. Shorter texts yield a single shingle, and empty texts yield none."""
    rows = words.owners()
    position = np.arange(len(rows))
    words_left = words.offsets[1:][rows] - position
    padded = np.concatenate([words.values, np.zeros(shingle_size, np.uint64)])
    hashes = words.values
    for offset in range(1, shingle_size):
        hashes = mix64(hashes) + padded[offset : offset + len(rows)] * (
            words_left > offset
        )
    return Ragged(mix64(hashes), words.offsets).where(
        (words_left >= shingle_size) | (position == words.offsets[rows])
    )
