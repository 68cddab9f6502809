"""Turn raw documents into packed training sequences in five stages, each consuming the previous stage's output.

Every stage except the last preserves its input columns. Null and empty texts pass all filters and end up as rows
without a bin. Rows with null or duplicate ids are evaluated on their own text, rows with the same id and text are
deduplicated in the near-duplicate stage, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm.columns import apply_preserving_columns
from readerpulse.llm.decontamination import find_contamination
from readerpulse.llm.line_dedup import drop_repeated_lines
from readerpulse.llm.near_duplicates import drop_near_duplicates
from readerpulse.llm.packing import pack_documents
from readerpulse.llm.queries import is_held_out, read_table
from readerpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from readerpulse.session import build_session
from readerpulse.storage.files import HadoopFileSystem
from readerpulse.storage.scratch import materialize, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Held-out labels are excluded from training."""
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).where("NOT is_toxic")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document and update ``n_chars``. No documents are dropped."""
    deduplicated = apply_preserving_columns(docs, drop_repeated_lines)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80 percent similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5 percent of the words."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).where("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, at most one per source in each. Output chunks include their text."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_tables() as store:
        for name, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the packed chunks. Fail fast if the output directory already exists."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="new folder for the packed pieces, as Parquet"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    if HadoopFileSystem(spark).exists(options.output_dir):
        parser.error(f"{options.output_dir} exists already")
    run(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
