"""Jobs that run each corpus operator on the tables in a directory and return a compact result per document."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm.chosen_path import Search
from readerpulse.llm.columns import text_or_empty
from readerpulse.llm.decontamination import find_contamination
from readerpulse.llm.line_dedup import drop_repeated_lines
from readerpulse.llm.near_duplicates import find_near_duplicates
from readerpulse.llm.packing import pack_documents
from readerpulse.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from readerpulse.llm.quality import fit_quality_model, score_quality
from readerpulse.llm.sharding import assign_shards
from readerpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from readerpulse.llm.web_archives import read_archives, resolve_revisits, write_archives
from readerpulse.storage.scratch import materialize, temporary_folder

# Placeholder, since the pages table has no fetch timestamp.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag from a model trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences and return the position of each document chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through web archives and return each payload's size, digest and location."""
    with temporary_folder(spark, "archives") as archive_dir:
        write_archives(
            read_table(spark, data_dir, "pages"), archive_dir, _UNKNOWN_CAPTURE_TIME
        )
        digests_df = read_archives(spark, archive_dir).selectExpr(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
        records_df = materialize(digests_df, "records")
    return resolve_revisits(records_df, ["payload_bytes", "payload_digest"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity_score").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.85 on three-word shingles."""
    search = Search(shingle_words=3, similarity_percent=85)
    groups_df = find_near_duplicates(read_table(spark, data_dir, "documents"), search)
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a masked model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one may reassign any row."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
