"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.operators.joins import FILTER_KEYS, is_small, prefilter

# Token patterns: runs of anything except ASCII whitespace, and runs of alphanumeric or non-ASCII characters.
# Java matches these named classes ten times faster than the equivalent negated ranges.
WHITESPACE_TOKEN_PATTERN = r"\S+"
ALNUM_TOKEN_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Tokenize text into lowercase words, splitting on ASCII punctuation and whitespace."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(ALNUM_TOKEN_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def one_based_sequence(length: Column) -> Column:
    """Return an array of the integers 1 to ``length``, or an empty array if ``length`` is less than 1."""
    return F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(
        F.array().cast("array<int>")
    )


def row_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    sparse: bool = False,
) -> DataFrame:
    """Add columns to every document from ``annotations``, a materialized table with at most one row per ``row_key``.

    ``derive_columns`` receives the matching row as a struct, or null for an unmatched document. Set ``sparse`` when
    many documents are unmatched: if the annotations are too large to broadcast but fit in a Bloom filter, a second
    scan lets those documents bypass the shuffle. The result is the same either way.
    """
    key_col = unique_column_name(docs, "_key")
    annotation_col = unique_column_name(docs, "_found")
    keyed_docs = docs.withColumn(key_col, row_key())
    lookup = annotations.select(
        F.col("row_key").alias(key_col), F.struct("*").alias(annotation_col)
    )
    if is_small(lookup):
        joined = keyed_docs.join(F.broadcast(lookup), key_col, "left")
    elif sparse and annotations.count() <= FILTER_KEYS:
        candidates, unmatched = (
            prefilter(keyed_docs, lookup, [key_col], how)
            for how in ("left_semi", "left_anti")
        )
        null_annotation = F.lit(None).cast(lookup.schema[annotation_col].dataType)
        joined = candidates.join(lookup, key_col, "left").unionByName(
            unmatched.withColumn(annotation_col, null_annotation)
        )
    else:
        joined = keyed_docs.join(lookup, key_col, "left")
    return joined.withColumns(dict(derive_columns(F.col(annotation_col)))).drop(
        key_col, annotation_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may drop rows or modify ``text``, discarding any other changes to the input columns."""
    temp_names = [
        name if name in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")
