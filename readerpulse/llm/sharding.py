"""Size-balanced sharding by range partitioning on sampled splitters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.columns import row_key, unique_column_name, text_or_empty
from readerpulse.storage.scratch import Store, scratch_tables

# Number of low key bits taken from the ID hash. The high bits come from the text hash, so duplicates sort together.
_ID_BITS = 24
_SAMPLES_PER_SPLITTER = 16
_MIN_PARTS = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    row_overhead: int = 16,
    tolerance: float = 0.01,
    max_range_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``row_overhead``), ``shard`` and ``slot`` (contiguous 0-based index per shard).

    Rows are range-partitioned on a deterministic hash of their text and ID. Each shard's size deviates from the mean
    by at most ``tolerance`` times the mean or the size of the largest document, whichever is greater. Duplicate
    texts stay in one shard unless their combined size exceeds that bound. No task sorts more than
    ``max_range_bytes`` at a time, regardless of shard size.

    A null text counts as zero bytes, and a null ID is treated like any other ID. Rows with the same text and ID count
    as one large document, but each gets its own slot. Very small or heavily skewed inputs may leave shards empty.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    size = F.octet_length(text_or_empty()).cast("long") + row_overhead
    key = F.xxhash64(text_or_empty()).bitwiseAND(-1 << _ID_BITS) + F.xxhash64(
        "doc_id"
    ).bitwiseAND((1 << _ID_BITS) - 1)
    keys_df = docs.groupBy(key.alias("key")).agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    with scratch_tables() as store:
        ranges = _compute_balanced_ranges(
            store(keys_df, "shard-keys"), shards, tolerance, max_range_bytes, store
        )

    # Assign each range to the shard that contains its byte midpoint.
    sizes = ranges["bytes"]
    row_counts = ranges["rows"]
    shard_ids = ((np.cumsum(sizes) - sizes / 2) * shards / max(sizes.sum(), 1)).astype(
        np.int32
    )
    row_offsets = np.cumsum(row_counts) - row_counts
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    range_col = unique_column_name(docs, "_range")
    range_window = Window.partitionBy(range_col).orderBy(key, row_key())
    sharded_df = docs.withColumn(
        range_col,
        _lookup_range(key, ranges["first"], shard=shard_ids, first_slot=first_slot),
    )
    slot = F.col(range_col)["first_slot"] + F.row_number().over(range_window) - 1
    return sharded_df.withColumns(
        {"size": size, "shard": F.col(range_col)["shard"], "slot": slot}
    ).drop(range_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_balanced_ranges(
    keys_df: DataFrame,
    shards: int,
    tolerance: float,
    max_range_bytes: int,
    store: Store,
) -> dict[str, np.ndarray]:
    """Starting from a single range, repeatedly split ranges that are too large to sort or to span a shard boundary.

    A range within its size limit is final, so its keys are filtered out of later passes.
    """
    ranges = _compute_range_stats(keys_df, np.zeros(1, np.int64))
    shard_bytes = ranges["bytes"].sum() / shards
    max_group_bytes = min(
        max(tolerance * shard_bytes, ranges["largest"].max(initial=0)), max_range_bytes
    )
    while len(sizes := ranges["bytes"]):
        end_offsets = np.cumsum(sizes)
        spans_boundary = (
            np.floor((end_offsets - sizes) / shard_bytes) + 1
            < end_offsets / shard_bytes
        )
        limit = np.minimum(
            np.where(spans_boundary, tolerance * shard_bytes, np.inf), max_range_bytes
        )
        single_text = ranges["first"] >> _ID_BITS == ranges["last"] >> _ID_BITS
        oversized = (
            (sizes > limit)
            & (ranges["first"] < ranges["last"])
            & ~(single_text & (sizes <= max_group_bytes))
        )
        if not oversized.any():
            break
        if not oversized.all():
            to_split = (
                _lookup_range(
                    F.col("key"), ranges["first"], overfull=oversized.astype(np.int32)
                )["overfull"]
                == 1
            )
            keys_df = store(keys_df.where(to_split), "shard-keys")
        n_parts = oversized * np.maximum(
            _MIN_PARTS,
            np.ceil(2 * sizes / min(shard_bytes / _MIN_PARTS, max_range_bytes)),
        )
        # Include each oversized range's last key to guarantee a split regardless of the sample.
        splitters = np.append(
            _sample_splitters(keys_df, ranges, n_parts.astype(int)),
            ranges["last"][oversized],
        )
        in_single_text = single_text[_find_range_indices(ranges["first"], splitters)]
        splitters = np.where(
            in_single_text, splitters, splitters >> _ID_BITS << _ID_BITS
        )
        # A text hash with several splitters indicates a large duplicate group, so also split at the end of that group.
        text_prefixes, splitter_counts = np.unique(
            splitters[~in_single_text], return_counts=True
        )
        splitters = np.append(
            splitters, text_prefixes[splitter_counts > 1] + (1 << _ID_BITS)
        )
        subranges = _compute_range_stats(
            keys_df, np.union1d(ranges["first"], splitters)
        )
        order = np.argsort(np.append(ranges["first"][~oversized], subranges["first"]))
        ranges = {
            name: np.append(values[~oversized], subranges[name])[order]
            for name, values in ranges.items()
        }
    return ranges


def _sample_splitters(
    keys_df: DataFrame, ranges: dict[str, np.ndarray], n_parts: np.ndarray
) -> np.ndarray:
    """Return quantiles of a size-weighted key sample that split each range into its ``n_parts`` subranges."""
    draws_per_byte = n_parts * _SAMPLES_PER_SPLITTER / ranges["bytes"]
    draws = (
        F.col("bytes")
        * _lookup_range(F.col("key"), ranges["first"], rate=draws_per_byte)["rate"]
    )
    uniform_hash = F.xxhash64("key", F.lit(len(n_parts))) / 2.0**64 + 0.5
    sample = (
        keys_df.select("key", draws.alias("draws"))
        .where(uniform_hash < F.col("draws"))
        .toArrow()
        .sort_by("key")
    )
    sampled_keys = np.repeat(
        sample["key"].to_numpy(),
        np.maximum(sample["draws"].to_numpy().round(), 1).astype(int),
    )
    keys_by_range = np.split(
        sampled_keys, np.searchsorted(sampled_keys, ranges["first"][1:])
    )
    quantiles = [
        keys[np.arange(1, n) * len(keys) // n]
        for keys, n in zip(keys_by_range, n_parts)
        if len(keys)
    ]
    return np.concatenate([np.empty(0, np.int64), *quantiles])


def _compute_range_stats(
    keys_df: DataFrame, range_starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the exact key bounds and size of each non-empty range, in key order."""
    stats_df = keys_df.groupBy(
        _lookup_range(F.col("key"), range_starts, start=range_starts).alias("range")
    ).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("bytes").alias("largest"),
    )
    table = stats_df.drop("range").toArrow().sort_by("first")
    return {name: table[name].to_numpy() for name in table.column_names}


def _find_range_indices(range_starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(range_starts[1:], keys, side="right")


def _lookup_range(
    key: Column, range_starts: np.ndarray, **fields: np.ndarray
) -> Column:
    """Return a struct column with the ``fields`` of the range that contains ``key``."""
    spark_types = {"int32": "int", "int64": "long", "float64": "double"}

    @F.arrow_udf(
        ", ".join(
            f"{name} {spark_types[values.dtype.name]}"
            for name, values in fields.items()
        )
    )
    def lookup_range_fields(keys: pa.Array) -> pa.Array:
        range_indices = _find_range_indices(range_starts, keys.to_numpy())
        return pa.StructArray.from_arrays(
            [values[range_indices] for values in fields.values()], list(fields)
        )

    return lookup_range_fields(key)
