"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ka", "lo", "mi", "ne", "su", "ta", "vo", "ré", "di", "pu"], repeat=3
    )
]
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def words(seed: object, count: int) -> list[str]:
    return random.Random(str(seed)).choices(WORDS, k=count)


def generate_text(seed: object, count: int = 80) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    return " ".join(
        word + "." * (index % 10 == 9) for index, word in enumerate(words(seed, count))
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split()
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(seed, num_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of doc_id, text and an optional source."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(partitions)


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return documents(spark, rows, 1).selectExpr("doc_id AS item_id", "text")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")
