"""Line-level deduplication across documents, for boilerplate such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.bloom import find_duplicate_candidates
from readerpulse.llm.columns import (
    ascii_lower,
    let,
    row_key,
    text_or_empty,
    join_annotations,
)
from readerpulse.operators.joins import lookup_join
from readerpulse.storage.scratch import materialize, materialized

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_key_length: int = 10,
    bits_per_line: int = 32,
    max_filter_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (before deduplication) and ``n_dropped``.

    A line's key is the line with whitespace trimmed and A-Z lowercased. For keys of at least ``min_key_length``
    code points, all occurrences in the document with the smallest ``doc_id`` are kept and the rest are dropped.
    Bloom filters select candidate duplicates, and only those are shuffled and verified by the SHA-256 of their
    key. Filter size therefore affects the cost but not the result.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as one document
    and are not deduplicated against each other. Rows with a null id are excluded from deduplication.
    """
    with materialized(_explode_keyed_lines(docs, min_key_length), "lines") as lines:
        candidates = find_duplicate_candidates(
            lines, F.xxhash64("digest"), bits_per_line, max_filter_bytes
        )
        with materialized(candidates, "suspects") as candidates, materialized(
            _find_first_occurrences(candidates), "keepers"
        ) as first_occurrences:
            duplicates = lookup_join(
                candidates, first_occurrences, ["digest"], spread_by=["row_key"]
            )
            duplicates_by_row = duplicates.where("row_key.doc_id != keeper").groupBy(
                "row_key"
            )
            lines_to_drop = materialize(
                duplicates_by_row.agg(
                    F.collect_set("line_number").alias("line_numbers")
                ),
                "dropped-lines",
            )
    return join_annotations(
        docs,
        lines_to_drop,
        lambda annotation: _line_removal_columns(annotation["line_numbers"]),
        sparse=True,
    )


def _explode_keyed_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    texts = docs.where("doc_id IS NOT NULL").select(
        row_key().alias("row_key"), text_or_empty().alias("text")
    )
    return (
        texts.select(
            "row_key", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .where(F.length("line") >= min_key_length)
        .select(
            "row_key",
            "line_number",
            F.unhex(F.sha2(ascii_lower(F.col("line")), 256)).alias("digest"),
        )
    )


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each key that occurs in at least two documents."""
    doc_id_ranges = candidates.groupBy("digest").agg(
        F.min("row_key.doc_id").alias("keeper"), F.max("row_key.doc_id").alias("last")
    )
    return doc_id_ranges.where("keeper < last").drop("last")


def _line_removal_columns(dropped_indices: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    lines = F.split(text_or_empty(), "\n")
    return {
        "text": F.when(dropped_indices.isNull(), F.col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("long"),
    }
