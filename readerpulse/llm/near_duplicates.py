"""Near-duplicate detection by clustering documents with similar sets of word shingles."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.chosen_path import Search, cluster_similar_sets
from readerpulse.llm.columns import (
    row_key,
    unique_column_name,
    text_or_empty,
    join_annotations,
)
from readerpulse.llm.set_sketches import compute_sketches
from readerpulse.llm.tokens import iter_batch_slices
from readerpulse.operators.joins import broadcast_if_small, lookup_join, prefilter
from readerpulse.storage.scratch import materialize, scratch_tables


def find_near_duplicates(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (true for the canonical document).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    A text that is null or has no words has an empty set and matches nothing. Each row is evaluated on its own text,
    even if its id is null or duplicated; null ids sort last. Rows with the same id and text get
    the same result.
    """

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "n_shingles": annotation["n_shingles"],
            "component_id": annotation["component_id"],
            "kept": annotation["kept"],
        }

    return join_annotations(
        docs, _assign_duplicate_clusters(docs, search), build_output_columns
    )


def drop_near_duplicates(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """Return the canonical documents chosen by :func:`find_near_duplicates`, deduplicated by id and text.

    The lookup table holds only dropped or repeated rows, so it scales with the duplicate count, not the corpus size.
    """
    duplicates = materialize(
        _assign_duplicate_clusters(docs, search)
        .where("NOT kept OR repeats > 1")
        .select("row_key", "kept"),
        "copies",
    )
    kept_col = unique_column_name(docs, "_kept")
    annotated_docs = join_annotations(
        docs, duplicates, lambda annotation: {kept_col: annotation["kept"]}, sparse=True
    )
    unique_docs = annotated_docs.where(F.col(kept_col).isNull())
    if duplicates.where("kept").count() == 0:
        return unique_docs.drop(kept_col)
    return unique_docs.union(
        annotated_docs.where(kept_col).dropDuplicates(["doc_id", "text"])
    ).drop(kept_col)


def _assign_duplicate_clusters(docs: DataFrame, search: Search) -> DataFrame:
    """Materialize the cluster of each ``row_key``. Sets are deduplicated first, so exact copies need no comparisons."""
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    canonical_row_key = F.expr(
        "min_by(row_key, struct(isnull(row_key.doc_id), row_key))"
    )

    def fetch_texts(requested_sets: DataFrame) -> DataFrame:
        keys = store(requested_sets.select("row_key", "set_id"), "wanted")
        matched_texts = prefilter(texts, keys, ["row_key"]).join(
            broadcast_if_small(keys), "row_key"
        )
        return matched_texts.select("set_id", "text").dropDuplicates(["set_id"])

    with scratch_tables() as store:
        sketches = store(_compute_sketches(texts, search.shingle_words), "sketches")
        distinct_sets = (
            sketches.where("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                canonical_row_key.alias("row_key"),
                F.first("signature").alias("signature"),
                F.max("text_bytes").alias("text_bytes"),
                F.count("*").alias("copies"),
            )
        )
        sets = store(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )

        components = broadcast_if_small(
            cluster_similar_sets(sets, fetch_texts, search, store)
        )
        clustered_sets = sets.join(components, "set_id", "left").where(
            "component IS NOT NULL OR copies > 1"
        )
        clustered_sets = store(
            clustered_sets.selectExpr(
                "set_digest", "row_key", "nvl(component, set_id) AS component"
            ),
            "grouped",
        )
        canonical_by_component = store(
            clustered_sets.groupBy("component").agg(canonical_row_key.alias("keeper")),
            "keepers",
        )
        canonical_by_set = lookup_join(
            clustered_sets.drop("row_key"),
            canonical_by_component,
            ["component"],
            spread_by=["set_digest"],
        )
        assignments = lookup_join(
            sketches, canonical_by_set, ["set_digest"], "left", spread_by=["row_key"]
        ).selectExpr(
            "row_key",
            "n_shingles",
            "nvl(keeper, row_key).doc_id AS component_id",
            "nvl(keeper, row_key) = row_key AS kept",
        )
        return materialize(
            assignments.groupBy(*assignments.columns).agg(
                F.count("*").alias("repeats")
            ),
            "near-duplicates",
        )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                passthrough_columns = {
                    name: batch[name][batch_slice] for name in ("row_key", "text_bytes")
                }
                yield pa.record_batch(
                    passthrough_columns
                    | compute_sketches(batch["text"][batch_slice], shingle_words)
                )

    texts_with_size = texts.withColumn("text_bytes", F.octet_length("text"))
    schema = f"{texts_with_size.drop('text').schema.toDDL()}, n_shingles long, set_digest binary, signature binary"
    return texts_with_size.mapInArrow(sketch_partition, schema)
