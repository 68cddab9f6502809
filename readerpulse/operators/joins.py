"""Joins between fact and lookup tables that handle both large lookups and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.storage.files import HadoopFileSystem

# Maximum size in bytes of a broadcast table's source Parquet files. A negative value disables the hint.
BROADCAST_LIMIT_SETTING = "spark.readerpulse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# A key is salted if it may account for this fraction of the rows. Even a key with a third of the rows
# is split into salt buckets that each fall below this threshold.
HOT_KEY_SHARE = 0.002
NUM_SALT_BUCKETS = 256
SALT_COLUMN = "_salt"

# A null key hashes to the seed of xxhash64.
NULL_KEY_HASH = 42

# Maximum Bloom filter size in 64-bit words, and the key count at which its false positive rate is about 10%.
BLOOM_FILTER_WORDS = 1 << 21
FILTER_KEYS = 25_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough to broadcast.

    File size is only a valid bound if the data has just been filtered, projected or aggregated since it was read.
    """
    spark = df.sparkSession
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    files = df.inputFiles()
    return bool(files) and HadoopFileSystem(spark).fit_in(files, limit_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_small` is true; otherwise return ``df`` unchanged for a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def prefilter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most rows that have no match in the materialized table ``lookup``, without shuffling ``df``.

    If the lookup keys are too large to broadcast, a bounded-size Bloom filter is used instead. All rows of a false
    positive key are then kept. With ``how`` set to left_anti, returns exactly the rows that left_semi would drop.
    """
    if is_small(lookup):
        return df.join(F.broadcast(lookup.select(*on)), list(on), how)
    word_index = F.expr(f"{_key_hash(on)} & {BLOOM_FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_key_hash(on)}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        mask.bitwiseAND(bloom_filter["_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small; otherwise use a shuffle join with salted hot keys.

    ``how`` is inner, left, left_semi or left_anti. ``spread_by`` names the columns of ``facts`` to hash for the
    salt, which should vary within a join key. Detecting hot keys requires a scan of ``facts``. If ``facts`` is
    expensive to compute, pass the cheaper upstream table that its keys come from as ``hot_keys_from``.
    """
    if is_small(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    hot_keys = find_hot_keys(facts if hot_keys_from is None else hot_keys_from, on)
    return salted_join(facts, lookup, on, how, spread_by=spread_by, hot_keys=hot_keys)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of up to ``1 / HOT_KEY_SHARE`` keys, including every key with ``HOT_KEY_SHARE`` of the rows."""
    return (
        df.selectExpr(f"{_key_hash(on)} AS key")
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: Sequence[int],
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``facts``, including null, to spread it across partitions.

    Only the lookup rows of hot keys are replicated. The salt is a deterministic hash of the ``spread_by``
    columns, so a retried task sends every row to the same partition.
    """
    if not hot_keys:
        return facts.join(lookup, list(on), how)
    salted_facts, salted_lookup = with_salts(
        facts, lookup, on, spread_by=spread_by, hot_keys=hot_keys
    )
    return salted_facts.join(salted_lookup, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_salts(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    hot_keys: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a :func:`salted_join`. ``hot_keys`` must not be empty."""
    num_buckets = f"if({_key_hash(on)} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)}), {NUM_SALT_BUCKETS}, 1)"
    salted_facts = facts.withColumn(
        SALT_COLUMN, F.expr(f"pmod(hash({', '.join(spread_by)}), {num_buckets})")
    )
    return salted_facts, lookup.withColumn(
        SALT_COLUMN, F.expr(f"explode(sequence(0, {num_buckets} - 1))")
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"
