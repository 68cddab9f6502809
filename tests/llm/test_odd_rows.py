"""Edge-case tests shared by all operators that add columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.llm import queries
from readerpulse.llm.decontamination import find_contamination
from readerpulse.llm.fingerprints import fingerprint_documents
from readerpulse.llm.line_dedup import drop_repeated_lines
from readerpulse.llm.near_duplicates import find_near_duplicates
from readerpulse.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from readerpulse.llm.quality import fit_quality_model, score_quality
from readerpulse.llm.sharding import assign_shards
from readerpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import to_sorted_tuples
from tests.llm.corpus import benchmark, documents, labels, generate_text

LONG_TEXT = generate_text("long", 200_000)
ROWS = [
    (1, None, "null"),
    (2, "", "empty"),
    (3, " \n\t", "blank"),
    (4, LONG_TEXT, "long"),
    (5, "x" * 2_000_000, "one word"),
    (6, generate_text("a"), "twin"),
    (6, generate_text("a"), "other twin"),
    (6, generate_text("b"), "same id"),
    (None, generate_text("c"), "no id"),
    (None, None, None),
]

# Each case is (operator, added columns, expected values for selected rows keyed by source).
CASES = {
    "quality": (
        lambda docs: score_quality(docs, fit_quality_model(docs)),
        ["quality_score", "keep"],
        {"null": (0, False), "empty": (0, False), "blank": (0, False)},
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs,
            fit_toxicity_model(docs, labels(docs.sparkSession, [(None, 1), (4, None)])),
        ),
        ["toxicity_score", "is_toxic"],
        {"null": (0, False), "long": (0, False), "no id": (0, False)},
    ),
    "fingerprints": (fingerprint_documents, ["fingerprint"], {}),
    "lines": (
        drop_repeated_lines,
        ["n_lines", "n_dropped"],
        {
            "null": (1, 0),
            "empty": (1, 0),
            "blank": (2, 0),
            "twin": (1, 0),
            "other twin": (1, 0),
            "no id": (1, 0),
        },
    ),
    "near duplicates": (
        find_near_duplicates,
        ["n_shingles", "component_id", "kept"],
        {
            "null": (0, 1, True),
            "empty": (0, 2, True),
            "one word": (1, 5, True),
            "no id": (76, None, True),
        },
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, benchmark(docs.sparkSession, [(1, " ".join(LONG_TEXT.split()[-20:]))])
        ),
        ["n_words", "n_hit", "contaminated"],
        {
            "null": (0, 0, False),
            "blank": (0, 0, False),
            "long": (200_000, 20, False),
            "no id": (80, 0, False),
        },
    ),
    "pseudo-likelihood": (
        lambda docs: score_pseudo_likelihood(docs, fit_masked_model(docs, turns=1)),
        ["n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"],
        {"null": (0, 0, None), "empty": (0, 0, None), "blank": (0, 0, None)},
    ),
    "shards": (
        lambda docs: assign_shards(docs, 1),
        ["size", "shard"],
        {"null": (16, 0), "one word": (2_000_016, 0)},
    ),
}
INTERNAL_COLUMN_NAMES = [
    "_key",
    "_found",
    "_range",
    "_term",
    "_text_hash",
    "row_key",
    "text_hash",
    "words",
    "toxic",
    "a.b",
]


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_column_name_collisions(spark, name):
    operator, added_columns, expected = CASES[name]
    docs = documents(spark, ROWS).withColumns(
        {column: F.lit("mine") for column in [*INTERNAL_COLUMN_NAMES, *added_columns]}
    )
    result = operator(docs).drop("text").toArrow()
    assert len(set(result.column_names)) == result.num_columns
    rows = {row["source"]: row for row in result.to_pylist()}
    assert result.num_rows == len(rows) == len(ROWS)
    assert {
        row[column] for row in rows.values() for column in INTERNAL_COLUMN_NAMES
    } == {"mine"}
    assert {
        source: tuple(rows[source][column] for column in added_columns)
        for source in expected
    } == expected
    assert [rows["twin"][column] for column in added_columns] == [
        rows["other twin"][column] for column in added_columns
    ]


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(spark, name):
    operator, added_columns, _ = CASES[name]
    assert to_sorted_tuples(operator(documents(spark, [])), *added_columns) == []


@pytest.mark.parametrize("rows", [0, 3])
def test_jobs_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    schemas = {
        "documents": "doc_id long, text string, source string",
        "pages": "page_id long, url string, html string",
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        nulls = spark.range(rows, numPartitions=1).select(
            F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
        )
        nulls.select("row.*").write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        queries.quality_scores,
        queries.packed_sequences,
        queries.archived_pages,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.language_model_scores,
        queries.balanced_shards,
        queries.deduplicated_lines,
    ):
        assert job(spark, str(tmp_path)).toArrow().num_rows == rows, job.__name__
