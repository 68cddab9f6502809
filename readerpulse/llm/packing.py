"""Best-fit bin packing of documents into training sequences, keeping related documents in separate bins."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.columns import WHITESPACE_TOKEN_PATTERN, let, text_or_empty
from readerpulse.llm.tokens import iter_batch_slices
from readerpulse.storage.scratch import materialize

_BINS_PER_POOL = 1 << 32


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    n_tokens: Column | None = None,
    cluster: Column | None = None,
    pool_size: int = 4096,
    per_source: int = 1,
    with_text: bool = False,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, separating those with the same ``source`` or ``cluster``.

    ``n_tokens`` is the document length: the word count by default, or :func:`token_count`. ``cluster`` identifies
    its duplicate group, such as a near-duplicate component; by default only identical texts share one. A document is
    split only if it exceeds ``capacity``. Chunks are hash-partitioned into pools of about ``pool_size``, regardless of
    source, and each pool is packed independently. Each chunk from a source needs a separate bin, so if one source
    dominates the corpus, bins fill up only if ``per_source`` allows more than one chunk per source.

    Returns one row per chunk: ``doc_id``, ``source``, ``cluster_hash``, ``token_start`` (its offset in the document),
    ``n_tokens``, ``bin_id`` and ``bin_offset``. A null source or cluster never causes a conflict. A document
    without tokens, such as a null text, gets one row with a null bin. Every row is packed, even if its id is
    null or duplicated. Other input columns are ignored.

    ``with_text`` adds each chunk's ``text``, at the cost of shuffling it once. Concatenating a document's chunks
    reproduces its text exactly, with null treated as empty. The rows of a bin are contiguous and ordered by offset.
    """
    if min(capacity, pool_size, per_source) < 1:
        raise ValueError("capacity, pool_size and per_source must be at least 1")
    if with_text and n_tokens is not None:
        raise ValueError(
            "Texts are cut between words, so with_text cannot be combined with n_tokens"
        )
    length = (
        F.regexp_count(text_or_empty(), F.lit(WHITESPACE_TOKEN_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    cluster = text_or_empty() if cluster is None else cluster
    docs_with_length = docs.select(
        "doc_id",
        "source",
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster_hash"),
        F.greatest(length.cast("long"), F.lit(0)).alias("length"),
        text_or_empty().alias("text"),
    )
    chunk_metadata = materialize(
        _split_into_chunks(docs_with_length, capacity), "pieces"
    )
    # Recompute the lengths to avoid materializing the text.
    chunks = (
        _split_into_chunks_with_text(docs_with_length, capacity)
        if with_text
        else chunk_metadata
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_bin_id = key[0].as_py() * _BINS_PER_POOL
        # Only a heavily duplicated row can skew a pool. An oversized pool is packed in multiple batches.
        for table in _rebatch(batches, 2 * pool_size):
            yield from _pack_chunks(
                table.drop_columns("pool"), capacity, per_source, next_bin_id
            ).to_batches()
            next_bin_id += table.num_rows

    n_pools = max(1, ceil(chunk_metadata.count() / pool_size))
    pooled_chunks = chunks.withColumn(
        "pool", F.pmod(F.xxhash64(*chunk_metadata.columns), F.lit(n_pools))
    )
    return pooled_chunks.groupBy("pool").applyInArrow(
        pack_pool, f"{chunks.schema.toDDL()}, bin_id long, bin_offset long"
    )


def token_count(tokenizer_file: str) -> Column:
    """Count the tokens in ``text`` using a ``tokenizers`` JSON file, which must be readable on every executor."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        for texts in batches:
            counts = []
            for batch_slice in iter_batch_slices(texts):
                counts += map(
                    len,
                    tokenizer.encode_batch(
                        texts[batch_slice].to_pylist(), add_special_tokens=False
                    ),
                )
            yield pa.array(counts, pa.int64())

    return count_tokens(text_or_empty())


def pack_best_fit(
    lengths: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
    per_source: int = 1,
) -> Iterator[tuple[int, int]]:
    """Assign each chunk to the fullest bin with enough space and no bitmask conflict; yield the bin id and offset.

    A bin's cluster bit is set by the first chunk from that cluster, and its source bit after ``per_source`` chunks.
    """
    bin_source_counts: Counter[tuple[int, int]] = Counter()
    bins_by_free_space: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []
    for length, source_bit, cluster_bit in zip(lengths, source_bits, cluster_bits):
        for index in range(
            bisect_left(bins_by_free_space, (length, 0)), len(bins_by_free_space)
        ):
            free_space, bin_id = bins_by_free_space[index]
            if not (
                source_masks[bin_id] & source_bit or cluster_masks[bin_id] & cluster_bit
            ):
                del bins_by_free_space[index]
                break
        else:
            free_space, bin_id = capacity, len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        bin_source_counts[bin_id, source_bit] += 1
        if bin_source_counts[bin_id, source_bit] == per_source:
            source_masks[bin_id] |= source_bit
        cluster_masks[bin_id] |= cluster_bit
        if free_space > length:
            insort(bins_by_free_space, (free_space - length, bin_id))
        yield bin_id, capacity - free_space


def _split_into_chunks(docs: DataFrame, capacity: int) -> DataFrame:
    chunks = docs.withColumn(
        "token_start",
        F.expr(f"explode(sequence(0, greatest(length - 1, 0), {capacity}))"),
    )
    return _with_chunk_token_count(chunks, capacity).drop("text")


def _split_into_chunks_with_text(docs: DataFrame, capacity: int) -> DataFrame:
    def build_chunk_texts(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words), F.lit(capacity))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, capacity), "")
        )

    words_and_spaces = F.regexp_extract_all(
        "text", F.lit(rf"\s*{WHITESPACE_TOKEN_PATTERN}\s*"), 0
    )
    chunk_texts = F.when(
        F.col("length") > capacity, let(words_and_spaces, build_chunk_texts)
    ).otherwise(F.array("text"))
    chunks = docs.select(
        *docs.drop("text").columns,
        F.posexplode(chunk_texts).alias("token_start", "text"),
    )
    return _with_chunk_token_count(
        chunks.withColumn("token_start", F.col("token_start").cast("long") * capacity),
        capacity,
    )


def _with_chunk_token_count(chunks: DataFrame, capacity: int) -> DataFrame:
    return chunks.withColumn(
        "n_tokens", F.expr(f"least(length - token_start, {capacity})")
    ).drop("length")


def _pack_chunks(
    chunks: pa.Table, capacity: int, per_source: int, first_bin_id: int
) -> pa.Table:
    """Pack chunks by decreasing length. The most frequent source goes first, opening bins for the others to fill."""

    def dictionary_encode(column_name: str) -> np.ndarray:
        """Encode distinct values as integers starting at 1, and null as 0."""
        return (
            chunks[column_name]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
            + 1
        )

    def to_bitmasks(column_name: str) -> list[int]:
        return [1 << code >> 1 for code in dictionary_encode(column_name).tolist()]

    chunks = chunks.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in chunks.column_names),
        ]
    )
    source_codes = dictionary_encode("source") * (chunks["n_tokens"].to_numpy() > 0)
    most_frequent_source = 1 + np.bincount(source_codes, minlength=2)[1:].argmax()
    chunks = chunks.take(
        np.argsort(source_codes != most_frequent_source, kind="stable")
    )
    lengths = [length for length in chunks["n_tokens"].to_pylist() if length]
    assignments = list(
        pack_best_fit(
            lengths,
            to_bitmasks("source"),
            to_bitmasks("cluster_hash"),
            capacity,
            per_source,
        )
    )
    null_padding = [None] * (chunks.num_rows - len(assignments))
    bin_ids = pa.array(
        [first_bin_id + bin_id for bin_id, _ in assignments] + null_padding, pa.int64()
    )
    offsets = pa.array([offset for _, offset in assignments] + null_padding, pa.int64())
    packed_chunks = chunks.append_column("bin_id", bin_ids).append_column(
        "bin_offset", offsets
    )
    return packed_chunks.sort_by([("bin_id", "ascending"), ("bin_offset", "ascending")])


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = pa.table(next(batches))
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch)])
        while buffer.num_rows > batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    yield from (
        buffer[start : start + batch_size]
        for start in range(0, buffer.num_rows, batch_size)
    )
