import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from readerpulse.storage.scratch import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, replace_words, generate_text, table

# Synthetic placeholder for an offensive word.
TOXIC_WORD = "grxblat"
ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 60)

CLEAN_DOCS = [(n, generate_text(n, 200), f"source{n % 9}") for n in range(200)]
DIRTY_DOCS = [
    *((n, f"{generate_text(n, 200)} {TOXIC_WORD}", "forum") for n in range(200, 240)),
    (300, f"{generate_text(300)}\n{FOOTER}", "site"),
    (301, f"{generate_text(301)}\n{FOOTER}", "site"),
    (400, replace_words(CLEAN_DOCS[0][1], 0, 2), "mirror"),
    (401, CLEAN_DOCS[1][1], "mirror"),
    (500, f"{generate_text(500)} {ITEM}", "quiz"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(CLEAN_DOCS + DIRTY_DOCS), corpus_dir / "documents.parquet")
    pd.DataFrame({"item_id": [0], "text": [ITEM]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    labelled = pd.DataFrame({"doc_id": range(0, 240, 2)})
    labelled.assign(toxic=(labelled.doc_id >= 200).astype(int)).to_parquet(
        corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_filters_dirty_documents_and_packs_clean_ones_intact(spark, data_dir):
    packed = to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir).where("bin_id IS NOT NULL"),
        "doc_id",
        "n_tokens",
    )
    assert packed == [*((n, 200) for n in range(200)), (300, 140), (301, 80)]


def test_cli_writes_cleaned_text_and_rejects_existing_output(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "packed")
    corpus_pipeline.main([data_dir, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, output_dir])
    expected = [
        *(row[:2] for row in CLEAN_DOCS),
        (300, f"{generate_text(300)}\n{FOOTER}"),
        (301, generate_text(301)),
        (401, ""),
    ]
    assert (
        to_sorted_tuples(spark.read.parquet(output_dir), "doc_id", "text") == expected
    )


def test_stages_handle_edge_case_rows_and_preserve_colliding_columns(spark, data_dir):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text("a")),
        (3, generate_text("b")),
        (3, generate_text("b")),
        (5, generate_text("c", 50_000)),
    ]
    columns = ("is_toxic", "n_lines", "kept", "_repeats", "contaminated", "_0", "a.b")
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.lit(None).cast("long")} | {c: F.lit(c) for c in columns}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), "stage")
        assert (
            result.dtypes == docs.dtypes
            and tuple(result.first()[-len(columns) :]) == columns
        )
        docs = result
    assert to_sorted_tuples(docs.where("n_chars <=> length(text)"), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (None,),
    ]
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert to_sorted_tuples(packed.groupBy("doc_id").sum("n_tokens")) == [
        (1, 0),
        (2, 0),
        (3, 80),
        (5, 50_000),
        (None, 80),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).count() == 0
