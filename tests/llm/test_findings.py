"""Tests for joining annotations back to documents when they are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from readerpulse.llm.columns import row_key, join_annotations
from readerpulse.storage.scratch import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, generate_text
from tests.work import measured

FLAGGED_ROWS = [
    (1, "a", "marked"),
    (1, "a", "marked"),
    (None, "b", "marked"),
    (None, None, "marked"),
]
UNFLAGGED_ROWS = [
    (1, "b", None),
    (None, "a", None),
    (2, None, None),
    *((n, generate_text(n, 10), None) for n in range(2000)),
]
CONFLICTING_COLUMNS = ["_key", "_found", "_word", "_bits", "row_key", "a.b"]


def build_flagged_df(spark, sparse):
    input_df = documents(spark, FLAGGED_ROWS + UNFLAGGED_ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    docs = materialize(input_df, "documents")
    annotations = (
        docs.where("source = 'marked'")
        .select(row_key().alias("row_key"), "source")
        .distinct()
    )
    result = join_annotations(
        docs,
        materialize(annotations, "marks"),
        lambda annotation: {"mark": annotation["source"]},
        sparse,
    )
    assert result.columns == [*docs.columns, "mark"]
    return result


@pytest.mark.parametrize(
    ("sparse", "filter_keys", "spared"),
    [(True, 3, True), (True, 2, False), (False, 3, False)],
)
def test_unmatched_rows_skip_shuffle_only_when_sparse_annotations_fit_filter(
    spark, no_broadcast, monkeypatch, sparse, filter_keys, spared
):
    monkeypatch.setattr("readerpulse.llm.columns.FILTER_KEYS", filter_keys)
    result = build_flagged_df(spark, sparse)
    with measured(spark) as metrics:
        assert Counter(to_sorted_tuples(result, "doc_id", "text", "mark")) == Counter(
            FLAGGED_ROWS + UNFLAGGED_ROWS
        )
    assert (metrics.shuffled_rows() < 30) == spared
