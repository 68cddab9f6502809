"""Line deduplication, decontamination and near duplicates against brute force, with and without broadcasts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from readerpulse.llm import queries, query_sql
from readerpulse.llm.bloom import find_duplicate_candidates
from readerpulse.llm.decontamination import find_contamination, winnow
from readerpulse.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    benchmark,
    documents,
    replace_words,
    generate_text,
    table,
    words,
)

JOBS = {
    queries.deduplicated_lines: query_sql.DEDUPLICATED_LINES_SQL,
    queries.benchmark_contamination: query_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: query_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def tricky_dir(tmp_path_factory):
    """Write an edge-case dataset and return its path.

    Covers benchmark items of every short length, passages at segment boundaries, near-duplicate lines and
    chains of near-duplicate documents.
    """
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("tricky")
    items = [
        " ".join(words(("item", size), size)) for size in (*range(1, 16), 40, 40)
    ] + ["ha " * 20, "", None, "?!"]
    lines = [
        "Exactly 10",
        " exactly 10\r",
        "Nine long",
        "ÉLAN élan élan",
        "élan élan élan",
    ]
    lines += ["\U0001f600" * 9, "", "\x0b"]
    texts = [None, "", "a", "A", "a b", "ha " * 12, "ha, " * 50]
    texts += [
        f"{generate_text(n, n)} {items[15].upper()} {generate_text(-n, 5)}"
        for n in (*range(980, 1030, 7), 2047)
    ]
    texts += [f"{generate_text(n, n)} {items[12]}" for n in range(1008, 1027)]
    texts += [" ".join(items[15].split()[start:]) for start in range(1, 30)]
    for item in items[:17]:
        texts += [
            item,
            item.replace(" ", "-\n"),
            item.rpartition(" ")[0],
            f"{generate_text(item, 30)} {item}x",
        ]
    texts += [
        "\n".join(rng.choices([*lines, generate_text(n, 5)], k=4)) for n in range(30)
    ]
    variant = generate_text("chain", 120)
    texts += [variant := replace_words(variant, n, rng.randrange(5)) for n in range(40)]
    pq.write_table(
        table(zip(rng.sample(range(-50, 1000), len(texts)), texts)),
        folder / "documents.parquet",
    )
    pq.write_table(
        table(enumerate(items)).rename_columns({"doc_id": "item_id"}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force_on_sample_data(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(JOBS[job], sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force_on_edge_cases_without_broadcasts(
    spark, tricky_dir, no_broadcast, job
):
    assert_same_rows(job(spark, tricky_dir), run_sql(JOBS[job], tricky_dir))


def test_detects_passages_starting_mid_item_with_broadcasts(spark, tricky_dir):
    expected = run_sql(query_sql.BENCHMARK_CONTAMINATION_SQL, tricky_dir)
    assert_same_rows(queries.benchmark_contamination(spark, tricky_dir), expected)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000, numPartitions=5).selectExpr("id % 299000 AS value")
    candidate_counts = (
        find_duplicate_candidates(df, F.xxhash64("value"), 32, 2**20)
        .groupBy(F.col("value") < 1000)
        .count()
    )
    counts = dict(candidate_counts.collect())
    assert counts[True] == 2000 and counts.get(False, 0) < 3000


def test_line_dedup_is_exact_with_saturated_bloom_filter(spark):
    repeated_line = "A line that repeats"
    rows = [
        (2, f"own line of two\n{repeated_line}"),
        (1, f"{repeated_line}\n{repeated_line}"),
        (3, f" {repeated_line.upper()}"),
        (None, repeated_line),
    ]
    docs = documents(
        spark,
        [*rows, (4, None), *((n, f"filler number {n // 2}") for n in range(10, 500))],
    )
    deduplicated = drop_repeated_lines(docs, max_filter_bytes=8).where(
        "nvl(doc_id, 0) < 10"
    )
    expected = [
        (1, f"{repeated_line}\n{repeated_line}"),
        (2, "own line of two"),
        (3, ""),
        (4, None),
        (None, repeated_line),
    ]
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == expected


def test_merges_hits_into_spans_and_flags_contamination_at_five_percent(spark):
    item = words("item", 20)
    text = " ".join([*words(1, 5), *item, *words(2, 10), *item[3:16]])
    docs = documents(
        spark,
        [
            (1, f"{text} {generate_text(3, 612)}"),
            (2, f"{text} {generate_text(3, 613)}"),
        ],
    )
    result = find_contamination(
        docs, benchmark(spark, [(item_id, " ".join(item)) for item_id in (7, 7, None)])
    )
    spans = [{"start": 5, "end": 25}, {"start": 35, "end": 48}]
    assert result.orderBy("doc_id").select(
        "n_hit", "hit_spans", "item_ids", "contaminated"
    ).toArrow().to_pydict() == {
        "n_hit": [33, 33],
        "hit_spans": [spans, spans],
        "item_ids": [[7], [7]],
        "contaminated": [True, False],
    }
    assert to_sorted_tuples(
        find_contamination(docs, benchmark(spark, [])), "n_hit"
    ) == [(0,), (0,)]


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    selected_ngrams = winnow(
        spark.createDataFrame([(words(0, 1000),)], ["words"]), [13]
    )
    positions = [
        position for (position,) in to_sorted_tuples(selected_ngrams, "position")
    ]
    # Winnowing should select about 2/9 of the n-grams.
    assert 180 < len(positions) < 270
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 995])
        )
        <= 8
    )
