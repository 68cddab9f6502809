"""Tests for shard assignment and sequence packing."""

import os
import random
from pathlib import Path
from zlib import crc32

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readerpulse.llm import queries
from readerpulse.llm.packing import pack_best_fit, pack_documents, token_count
from readerpulse.llm.sharding import assign_shards, write_shards
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, generate_text
from tests.work import measured


def assert_balanced(rows, num_shards):
    target_size = rows["size"].sum() / num_shards
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(num_shards))
    assert (sizes - target_size).abs().max() <= max(
        0.01 * target_size, rows["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


def test_sample_is_split_into_forty_balanced_shards(spark, large_sample_dir):
    rows = queries.balanced_shards(spark, large_sample_dir).toPandas()
    assert_balanced(rows, 40)
    rows = rows.merge(
        pd.read_parquet(f"{large_sample_dir}/documents.parquet"),
        how="outer",
        validate="1:1",
    )
    encoded = rows.text.str.encode("utf-8")
    assert (rows["size"] == encoded.map(len) + 16).all() and (
        rows.text_crc32 == encoded.map(crc32)
    ).all()


def test_only_oversized_duplicate_groups_are_split_across_shards(spark, tmp_path):
    rows = [
        (n, "the same text" if n % 3 == 0 else f"text {n // 6}") for n in range(9000)
    ]
    assigned = assign_shards(documents(spark, rows), 7, max_range_bytes=5000)
    result = assigned.toPandas()
    assert_balanced(result, 7)
    shards_per_text = result.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["the same text"]

    reassigned = assign_shards(
        documents(spark, rows[::-1], partitions=5), 7, max_range_bytes=5000
    )
    write_shards(reassigned, f"{tmp_path}/shards")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *assigned.columns
    ) == to_sorted_tuples(assigned)


def test_sharding_skewed_data_uses_a_bounded_number_of_scans(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id % 5 = 0, string(id), 'the same text') AS text"
    )
    with measured(spark) as metrics:
        assigned = assign_shards(docs, 7)
    assert metrics.scans("bytes") <= 15
    assert_balanced(assigned.toPandas(), 7)


def test_duplicate_rows_get_distinct_slots_when_shards_outnumber_rows(spark):
    assert to_sorted_tuples(
        assign_shards(documents(spark, [(None, "a")] * 3), 40), "slot"
    ) == [(0,), (1,), (2,)]


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 3), st.integers(0, 8)),
        min_size=1,
        max_size=40,
    )
)
@settings(deadline=None, database=None)
def test_best_fit_picks_the_fullest_bin_without_a_conflict(chunks):
    lengths, sources, clusters = zip(*chunks)
    bins = []
    for chunk, placement in zip(
        chunks,
        pack_best_fit(
            lengths, [1 << n for n in sources], [1 << n for n in clusters], 10
        ),
    ):
        bin_sizes = {
            bin_id: sum(other[0] for other in bin_chunks)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if all(
                other[1] != chunk[1] and other[2] != chunk[2] for other in bin_chunks
            )
        }
        assert placement == max(
            ((n, size) for n, size in bin_sizes.items() if size + chunk[0] <= 10),
            key=lambda x: x[1],
        )
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append(chunk)


def test_every_token_is_packed_once_without_bin_conflicts(spark):
    rng = random.Random(0)
    sources = ["hot" if n % 3 == 0 else str(rng.randrange(30)) for n in range(3000)]
    rows = [
        (n, generate_text(n % 900, 1 + n % 900 % 140), source)
        for n, source in enumerate(sources)
    ]
    chunks = pack_documents(
        documents(spark, rows), capacity=100, pool_size=500
    ).toPandas()
    assert chunks.groupby("doc_id").n_tokens.sum().tolist() == [
        len(text.split()) for _, text, _ in rows
    ]
    for group_col, offset_col in (("doc_id", "token_start"), ("bin_id", "bin_offset")):
        ordered = chunks.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).n_tokens.cumsum() - ordered.n_tokens
            == ordered[offset_col]
        ).all()
    assert not (
        chunks.duplicated(["bin_id", "source"])
        | chunks.duplicated(["bin_id", "cluster_hash"])
    ).any()
    bin_sizes = chunks.groupby("bin_id").n_tokens.sum()
    assert bin_sizes.max() <= 100 and bin_sizes.mean() > 95


def test_per_source_limit_allows_multiple_chunks_per_bin(spark):
    packed = pack_documents(
        documents(spark, [(n, str(n), "only") for n in range(7)]), per_source=3
    )
    assert to_sorted_tuples(packed.groupBy("bin_id").count()) == [
        (0, 3),
        (1, 3),
        (2, 1),
    ]


def test_packing_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "s"),
        (2, "", None),
        (None, "a b", None),
        (3, "c", None),
        (4, "w " * 50_000, "s"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["length", "pool", "bin_id", "n_tokens"], F.lit("mine"))
    )
    assert to_sorted_tuples(
        pack_documents(docs, capacity=25_000),
        "doc_id",
        "token_start",
        "n_tokens",
        "bin_id",
    ) == [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 0, 1, 2),
        (4, 0, 25_000, 0),
        (4, 25_000, 25_000, 1),
        (None, 0, 2, 2),
    ]
    packed_duplicates = pack_documents(
        documents(spark, [(1, "a", None)] * 50), pool_size=4
    )
    assert len(set(to_sorted_tuples(packed_duplicates, "bin_id"))) == 50
    assert to_sorted_tuples(pack_documents(documents(spark, []))) == []


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files"
)
def test_packing_accepts_custom_token_count_and_cluster_columns(spark):
    n_tokens = token_count(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    docs = documents(
        spark, [(1, "Hello, world!"), (2, "Hello"), (3, "Hello there"), (4, None)]
    )
    packed = pack_documents(docs, n_tokens=n_tokens, cluster=F.col("doc_id") % 2)
    assert to_sorted_tuples(packed, "doc_id", "n_tokens", "bin_id") == [
        (1, 4, 0),
        (2, 1, 0),
        (3, 2, 1),
        (4, 0, None),
    ]


def test_packing_with_text_round_trips_documents_and_preserves_layout(spark):
    texts = [
        None,
        "",
        " \n",
        "\t a\u00a0b \r\n" * 45,
        generate_text("full", 40),
        *(generate_text(n, 1 + n) for n in range(60)),
    ]
    rows = [(n, text, f"source{n % 7}") for n, text in enumerate(texts)]
    docs = documents(
        spark, [*rows, (None, "twice over", None), (None, "twice over", None)]
    )
    docs = docs.withColumns(
        {name: docs.source for name in ("length", "token_start", "pool")}
    )
    layout = pack_documents(docs, capacity=20, pool_size=50)
    packed = pack_documents(docs, capacity=20, pool_size=50, with_text=True)
    assert to_sorted_tuples(packed, *layout.columns) == to_sorted_tuples(layout)

    chunks = packed.collect()
    assert all(len(chunk.text.encode().split()) == chunk.n_tokens for chunk in chunks)
    ordered = sorted(chunks, key=lambda chunk: chunk.token_start)
    rebuilt = [
        "".join(chunk.text for chunk in ordered if chunk.doc_id == n)
        for n in [*range(len(texts)), None]
    ]
    assert rebuilt == [*(text or "" for text in texts), "twice over" * 2]
    for previous, chunk in zip([None, *chunks], chunks):
        if chunk.bin_offset:
            assert (chunk.bin_id, chunk.bin_offset) == (
                previous.bin_id,
                previous.bin_offset + previous.n_tokens,
            )


def test_packing_with_text_rejects_custom_token_counts(spark):
    docs = documents(spark, [])
    with pytest.raises(ValueError):
        pack_documents(docs, n_tokens=docs.doc_id, with_text=True)
