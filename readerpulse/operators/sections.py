"""Section-level usage: the article-to-section lookup, and article counts per week and window."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.calendar import week_offset
from readerpulse.functions.phrases import first_match
from readerpulse.functions.sections import (
    CATALOGUE_RULES,
    OTHER,
    SECTION_COLUMNS,
    SECTIONS,
    TABLET_RULES,
)
from readerpulse.operators.joins import (
    NULL_KEY_HASH,
    SALT_COLUMN,
    find_hot_keys,
    is_small,
    lookup_join,
    with_salts,
)
from readerpulse.operators.periods import (
    RUNS_PER_GROUP,
    USER_WINDOW_KEYS,
    expand_to_windows,
    build_run_bit_lookup,
    with_run_masks,
)
from readerpulse.storage.scratch import Store, materialize

# Aggregate expression that selects the section with the highest weight, breaking ties alphabetically.
FAVOURITE_SECTION = "min(struct(-weight, section)).section"

_DATE_COLUMNS = (
    "period_current",
    "period_active",
    "roll_cont_weeks",
    "activity_date",
    "span",
    "run_group",
    "runs",
)
_SECTION_HIT_COLUMNS = ("userid", *_DATE_COLUMNS, "content_id", "forced_section")
_FINAL_SECTION = f"coalesce(forced_section, section, '{OTHER}') AS final_section"


def catalogue_section_names(catalogue: DataFrame) -> DataFrame:
    """Return catalogue rows with a non-null key, adding the lower-cased section ``name``."""
    return catalogue.where("content_key IS NOT NULL").selectExpr(
        "*", "lower(section_level2) AS name"
    )


def tablet_section_names(tablet_articles: DataFrame) -> DataFrame:
    """Return tablet rows with a non-null article ID, adding ``content_key`` and the lower-cased section ``name``."""
    keyed = tablet_articles.where("article_id IS NOT NULL")
    return keyed.selectExpr(
        "*", "article_id AS content_key", "lower(section_name) AS name"
    )


def content_sections(
    catalogue: DataFrame, tablet_articles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``content_key`` and standard ``section`` pairs from both sources.

    A key may map to several sections. ``by`` lists columns, present in both sources, that identify separate lookups.
    """
    web_section = first_match("name", CATALOGUE_RULES, OTHER).alias("section")
    tablet_section = first_match("name", TABLET_RULES, OTHER).alias("section")
    web = catalogue_section_names(catalogue).select(*by, "content_key", web_section)
    tablet = tablet_section_names(tablet_articles).select(
        *by, "content_key", tablet_section
    )
    return web.unionByName(tablet).distinct()


def section_names(product_rules: DataFrame) -> list[str]:
    """Return every section a hit can be assigned to: the standard ones and those forced by product rules."""
    return sorted(
        {*SECTIONS, *product_rules.agg(F.collect_set("forced_section")).first()[0]}
    )


def assign_hit_sections(
    hits: DataFrame,
    lookup: DataFrame,
    store: Store = materialize,
    raw_hits: DataFrame | None = None,
) -> DataFrame:
    """Return listed hits once per ``final_section``: the product's forced section, else the article's, else Other.

    Keeps the reader, date and article columns. If the join needs a shuffle, hits are first pre-aggregated and
    materialized with ``store``, so the ``hits`` column holds each row's hit count. A lookup that has
    ``period_current`` is joined per run.

    To skip that materialization and its shuffle, pass ``raw_hits``: a table that is cheap to scan, whose
    ``content_id`` is used to detect hot keys.
    """
    keyed = _with_content_key(hits)
    if raw_hits is not None or is_small(lookup):
        reads = keyed.selectExpr("*", "1L AS hits")
    else:
        reads = store(
            keyed.groupBy(*keyed.columns).agg(F.count("*").alias("hits")), "reads"
        )
    joined = _join_section_lookup(reads, lookup, raw_hits)
    return joined.selectExpr(
        *(name for name in (*reads.columns, SALT_COLUMN) if name in joined.columns),
        _FINAL_SECTION,
    )


def section_counts_by_run(
    hits: DataFrame, lookup: DataFrame, run_dates: Sequence[date], raw_hits: DataFrame
) -> DataFrame:
    """Compute :func:`section_counts` of listed hits for several runs, each using its rows of the stored ``lookup``.

    Each hit has a bitmask of the runs that assign it to a section, so articles are deduplicated once for all runs.
    Only the final counts are expanded per run. ``raw_hits`` is the unprocessed source table of the hits.
    """
    reads = _with_content_key(with_run_masks(hits, run_dates))
    group_keys = ["userid", "period_active", "run_group", "final_section"]
    section_hits = (
        _join_section_lookup(
            reads, _build_section_run_masks(lookup, run_dates), raw_hits
        )
        .selectExpr(
            *group_keys[:-1],
            _FINAL_SECTION,
            "content_id",
            "runs & coalesce(placed_by, -1) AS runs",
        )
        .where("runs != 0")
    )
    bits = range(min(len(set(run_dates)), RUNS_PER_GROUP))
    count_exprs = ", ".join(
        f"sum(if(content_id IS NULL, 0, bit_get(runs, {bit})))" for bit in bits
    )
    counts = (
        section_hits.groupBy(*group_keys, "content_id")
        .agg(F.expr("bit_or(runs) AS runs"))
        .groupBy(*group_keys)
        .agg(F.expr("bit_or(runs) AS runs"), F.expr(f"array({count_exprs}) AS counts"))
        .repartition("userid")
    )
    per_run = counts.join(build_run_bit_lookup(counts, run_dates), "run_group").where(
        "bit_get(runs, run_bit) = 1"
    )
    return _select_count_columns(
        per_run.withColumn("art_cnt", F.expr("counts[run_bit]"))
    )


def _build_section_run_masks(lookup: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build a run bitmask per article and section. A null section marks runs whose lookup lacks the article."""
    indexed = lookup.join(build_run_bit_lookup(lookup, run_dates), "period_current")
    mask_expr = "bit_or(shiftleft(1L, run_bit))"
    mapped = indexed.groupBy("content_key", "run_group", "section").agg(
        F.expr(f"{mask_expr} AS placed_by")
    )
    unmapped = indexed.groupBy("content_key", "run_group").agg(
        F.expr(f"~{mask_expr} AS placed_by")
    )
    return mapped.unionByName(unmapped, allowMissingColumns=True)


def _with_content_key(hits: DataFrame) -> DataFrame:
    columns = (name for name in hits.columns if name in _SECTION_HIT_COLUMNS)
    return hits.selectExpr(
        *columns, "if(forced_section IS NULL, content_id, NULL) AS content_key"
    )


def _join_section_lookup(
    reads: DataFrame, lookup: DataFrame, raw_hits: DataFrame | None = None
) -> DataFrame:
    """Left-join the lookup. A shuffle join detects hot keys in ``raw_hits``, or else needs ``reads`` materialized."""
    join_keys = [name for name in lookup.columns if name in reads.columns]
    if is_small(lookup):
        return reads.join(F.broadcast(lookup), join_keys, "left")
    if raw_hits is not None:
        return _salted_join_by_article(reads, lookup, raw_hits)
    keyed = reads.where("content_key IS NOT NULL")
    joined = lookup_join(keyed, lookup, join_keys, "left", spread_by=["userid"])
    return joined.unionByName(
        reads.where("content_key IS NULL"), allowMissingColumns=True
    )


def _salted_join_by_article(
    reads: DataFrame, lookup: DataFrame, raw_hits: DataFrame
) -> DataFrame:
    """Run a salted join that co-locates hits by reader, week and article, including those with a forced section.

    The result keeps the salt column, so grouping by salt and article deduplicates reads without another shuffle.
    """
    salted_reads, salted_lookup = with_salts(
        reads,
        lookup.withColumnRenamed("content_key", "content_id"),
        ["content_id"],
        spread_by=["userid", "if(content_id IS NULL, activity_date, period_active)"],
        hot_keys=[NULL_KEY_HASH, *find_hot_keys(raw_hits, ["content_id"])],
    )
    key_aliases = {
        name: f"lookup_{name}"
        for name in salted_lookup.columns
        if name in salted_reads.columns
    }
    condition = " AND ".join(
        [
            "forced_section IS NULL",
            *(f"{key} = {alias}" for key, alias in key_aliases.items()),
        ]
    )
    aliased_lookup = salted_lookup.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    return salted_reads.join(aliased_lookup, F.expr(condition), "left").drop(
        *key_aliases.values()
    )


def section_counts(section_hits: DataFrame) -> DataFrame:
    """Count the distinct articles each reader opened per run, week and section."""
    group_keys = ["userid", "period_current", "period_active", "final_section"]
    article_keys = [
        name for name in ("content_id", SALT_COLUMN) if name in section_hits.columns
    ]
    reads = section_hits.select(*group_keys, *article_keys).distinct()
    return _select_count_columns(
        reads.groupBy(*group_keys).agg(F.count("content_id").alias("art_cnt"))
    )


def _select_count_columns(counts: DataFrame) -> DataFrame:
    return counts.select(
        "userid",
        "period_current",
        "period_active",
        week_offset("period_current", "period_active").alias("roll_cont_weeks"),
        "final_section",
        "art_cnt",
    )


def section_weights(section_hits: DataFrame) -> DataFrame:
    """Sum each reader's weekly article counts into a ``weight`` per ``section``, excluding Other."""
    return (
        section_hits.where(f"content_id IS NOT NULL AND final_section != '{OTHER}'")
        .groupBy("userid", F.col("final_section").alias("section"))
        .agg(F.count_distinct("period_active", "content_id").alias("weight"))
    )


def pivot_sections(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and pivot the summed ``art_cnt`` into one column per standard section, defaulting to 0."""
    return counts.groupBy(*keys).agg(
        *(
            F.expr(f"sum(if(final_section = '{section}', art_cnt, 0)) AS {column}")
            for section, column in SECTION_COLUMNS.items()
        )
    )


def section_windows(counts: DataFrame) -> DataFrame:
    """Roll :func:`section_counts` up to one wide row per reader and window.

    The input has at most one row per reader, week and section. Rows are repartitioned while still
    narrow, before being expanded to their windows and pivoted.
    """
    return pivot_sections(
        expand_to_windows(counts.repartition("userid")), USER_WINDOW_KEYS
    )
