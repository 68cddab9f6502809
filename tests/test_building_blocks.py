"""Tests comparing the generic operators with brute-force Python implementations."""

import random
from collections import Counter
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readerpulse.operators.components import connected_components
from readerpulse.operators.grouping import count_shared_users
from readerpulse.operators.joins import BROADCAST_LIMIT_SETTING, is_small, lookup_join
from readerpulse.operators.percentiles import exact_percentiles
from readerpulse.operators.ranking import with_global_row_number
from readerpulse.operators.timelines import as_of_join, fill_gaps, sessionize_intervals
from readerpulse.storage.scratch import materialize
from tests.compare import assert_same_rows, to_sorted_tuples


def make_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])
    )


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def fixed_partitions(spark):
    """Return a session with adaptive partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_percentiles_match_exact_rational_arithmetic(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(1, rng.choice([1, 3, 500])) for _ in range(size)]
        for size in range(1, 202)
    }

    def percentile(values, percent):
        ordered = sorted(values) + [0]
        index, fraction = divmod(Fraction(percent, 100) * (len(values) - 1), 1)
        return float(ordered[index] * (1 - fraction) + ordered[index + 1] * fraction)

    df = make_df(
        spark,
        "g v",
        [(size, value) for size, values in groups.items() for value in [*values, None]],
    )
    assert to_sorted_tuples(
        exact_percentiles(df, ["g"], "v", {"low": 33, "median": 50, "high": 66})
    ) == [
        (
            size,
            size,
            sum(values),
            *(percentile(values, percent) for percent in (33, 50, 66)),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = make_df(
        spark, "key label", [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (-1, "e")]
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how, spread_by=["id"]),
        facts.join(lookup, "key", how),
    )


def test_salted_join_spreads_a_hot_key_evenly(fixed_partitions):
    facts = fixed_partitions.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 1, id) AS key"
    )
    joined = lookup_join(
        facts, fixed_partitions.range(60_000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 1.5 * min(partition_sizes)


def test_is_small_requires_a_known_size_within_broadcast_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "20000")
    path = str(tmp_path / "a name with spaces and 100%")
    session.range(100_000).selectExpr(
        "xxhash64(id) AS id", "id % 3 AS kind"
    ).write.parquet(path)
    kinds = session.read.parquet(path).select("kind").distinct()
    assert not is_small(session.range(1))
    assert not is_small(kinds)
    assert is_small(materialize(kinds, "kinds"))


def test_global_row_numbers_are_consecutive_across_partitions(fixed_partitions):
    df = fixed_partitions.range(5000).selectExpr(
        "string(id) AS name", "if(id % 3 = 0, 5, id % 11) AS score"
    )
    numbered = to_sorted_tuples(
        with_global_row_number(df, [F.desc("score"), F.asc("name")], "rank"),
        "rank",
        "score",
        "name",
    )
    ordered = sorted(
        ((score, name) for _, score, name in numbered),
        key=lambda row: (-row[0], row[1]),
    )
    assert numbered == [
        (rank, *row) for rank, row in zip(range(1, 5001), ordered, strict=True)
    ]


def test_sessionization_measures_gaps_from_the_running_max_end(spark):
    intervals = [
        ("a", 1, 20),
        ("a", 2, 3),
        ("a", 22, 22),
        ("a", 25, 26),
        ("a", 25, 25),
        ("b", 2, 2),
    ]
    sessions = sessionize_intervals(
        make_df(spark, "key start end", intervals), "key", "start", "end", max_gap=2
    )
    assert [row[-1] for row in to_sorted_tuples(sessions)] == [1, 1, 1, 2, 2, 1]


def test_as_of_join_returns_latest_state_within_max_age(spark):
    facts = make_df(
        spark,
        "key day",
        [("a", january(day)) for day in (1, 2, 4, 5, 7, 8)] + [("b", january(5))],
    )
    states = make_df(
        spark, "key day state", [("a", january(2), "x"), ("a", january(5), "y")]
    )
    joined = as_of_join(facts, states, "key", "day", "state", max_age_days=2)
    assert [row[-1] for row in to_sorted_tuples(joined)] == [
        None,
        "x",
        "x",
        "y",
        "y",
        None,
        None,
    ]


def test_missing_dates_are_zero_filled_across_the_full_range(spark):
    series = make_df(
        spark,
        "key day n",
        [("a", january(2), 5), ("a", january(4), 6), ("b", january(5), 7)],
    )
    filled = fill_gaps(
        series, ["key"], "day", ["n"], F.lit(january(1)), F.lit(january(5))
    )
    assert [row[-1] for row in to_sorted_tuples(filled, "key", "day", "n")] == [
        0,
        5,
        0,
        6,
        0,
        0,
        0,
        0,
        0,
        7,
    ]


def test_shared_users_counts_each_user_once_per_pair(spark):
    rng = random.Random(1)
    items_by_user = {
        user: rng.choices("abcde", k=rng.randint(1, 6)) for user in range(60)
    }
    expected = Counter(
        (a, b)
        for items in items_by_user.values()
        for a in set(items)
        for b in set(items)
    )
    df = make_df(
        spark,
        "userid item",
        [(user, item) for user, items in items_by_user.items() for item in items],
    )
    assert {
        (a, b): user_count
        for a, b, user_count in to_sorted_tuples(
            count_shared_users(df, "item", list("abcdef"))
        )
    } == expected


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = [f"n{i:03d}" for i in range(400)]
    chain, star = nodes[:200], nodes[200:398]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    components = connected_components(
        materialize(make_df(spark, "a b", [*edges, ("x", None)]), "links")
    )
    groups = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in groups.collect()) == [chain, star, ["x", "y"]]
