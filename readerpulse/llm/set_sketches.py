"""MinHash signatures of shingle sets, and exact Jaccard comparison between two blocks of texts."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from readerpulse.llm.tokens import (
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    hash_words,
    mix64,
    hash_shingles,
    iter_batch_slices,
    text_bytes,
)

# Number of 16-bit MinHash values per signature.
SIGNATURE_LENGTH = 128

_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | 1
).astype(np.uint32)[:, None]
_CHUNK_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    return hash_shingles(
        hash_words(text_bytes(texts), WHITESPACE_SPLIT_TABLE), shingle_size
    ).distinct()


def compute_sketches(texts: pa.Array, shingle_size: int) -> dict[str, pa.Array]:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingle_sets = build_shingle_sets(texts, shingle_size)
    hashes_by_text = np.split(shingle_sets.values, shingle_sets.offsets[1:-1])
    min_hashes = np.full((len(hashes_by_text), SIGNATURE_LENGTH), 2**32 - 1, np.uint32)
    for row, hashes in zip(min_hashes, hashes_by_text):
        for start in range(0, len(hashes), _CHUNK_SIZE):
            np.minimum(
                row,
                (
                    _PERMUTATION_MULTIPLIERS
                    * hashes[start : start + _CHUNK_SIZE].astype(np.uint32)
                ).min(axis=1),
                out=row,
            )
    signatures = mix64(min_hashes.astype(np.uint64)).astype(np.uint16)
    return {
        "n_shingles": pa.array(shingle_sets.lengths()),
        "set_digest": pa.array(
            [blake2b(hashes, digest_size=16).digest() for hashes in hashes_by_text],
            pa.binary(),
        ),
        "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
    }


def count_signature_matches(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Count the matching MinHash values for every pair of left and right signatures."""
    left_matrix, right_matrix = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(
            -1, SIGNATURE_LENGTH
        )
        for side in (left, right)
    )
    counts = np.empty((len(left_matrix), len(right_matrix)), np.uint8)
    for start in range(0, len(left_matrix), 16):
        matches = left_matrix[start : start + 16, None] == right_matrix
        counts[start : start + 16] = np.bitwise_count(matches.view(np.uint64)).sum(
            axis=2, dtype=np.uint8
        )
    return counts


def find_similar_pairs(
    texts: pa.Array,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    shingle_size: int,
    similarity_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) text index pairs whose exact Jaccard similarity is at least ``similarity_percent``."""
    shingle_sets = Ragged.chain(
        [
            build_shingle_sets(texts[chunk], shingle_size)
            for chunk in iter_batch_slices(texts)
        ]
    )
    intersection = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for incidence in _iter_incidence_blocks(shingle_sets):
        intersection += (incidence[left_indices] @ incidence[right_indices].T).astype(
            np.int64
        )
    union = (
        shingle_sets.lengths()[left_indices, None]
        + shingle_sets.lengths()[right_indices]
        - intersection
    )
    rows, columns = np.nonzero(100 * intersection >= similarity_percent * union)
    return left_indices[rows], right_indices[columns]


def _iter_incidence_blocks(shingle_sets: Ragged) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column blocks, omitting shingles that occur in only one set."""
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    rows = shingle_sets.owners()[is_shared]
    n_shared = np.count_nonzero(doc_freqs > 1)
    for start in range(0, n_shared, _CHUNK_SIZE):
        in_block = columns // _CHUNK_SIZE == start // _CHUNK_SIZE
        incidence = np.zeros(
            (len(shingle_sets.offsets) - 1, min(_CHUNK_SIZE, n_shared - start)),
            np.float32,
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        yield incidence
