"""Tests for the shuffle cost of activity stream ingestion."""

from readerpulse.sources.inputs import Inputs
from readerpulse.streaming.ingest import ActivityIngest
from tests.compare import to_sorted_tuples
from tests.tables import day, hit, write_inputs
from tests.work import measured


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(
    spark, tmp_path
):
    hits = [hit(f"u{i}", 3) for i in range(2000)]
    duplicates = [hits[0], hits[1] | {"load_date": day(0)}]
    non_duplicates = [
        hits[2] | {"customer_id": "same id"},
        hit("late", 3, load_date=day(0)),
        hit(None, 3),
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path, activity=hits + duplicates + non_duplicates)
    )
    job = ActivityIngest(inputs, str(tmp_path / "job"))
    with measured(spark) as metrics:
        job.apply(inputs.activity, 0)
    assert to_sorted_tuples(job.result()) == [
        (day(3), "clean", 2002, 1, 2002),
        (day(3), "quarantine", 1, 0, 0),
    ]
    # Each hit's deduplication key is shuffled once.
    assert metrics.shuffled_rows() < len(hits) + 100
