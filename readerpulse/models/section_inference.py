"""Infers sections for unlabelled articles by label propagation over articles viewed in the same session."""

from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE
from readerpulse.functions.hits import HAS_SESSION, IS_ARTICLE_VIEW
from readerpulse.functions.sections import OTHER
from readerpulse.operators.joins import lookup_join
from readerpulse.operators.ranking import top_n_per_group
from readerpulse.plans.run_plan import RunPlan
from readerpulse.storage.scratch import materialize, materialized, scratch_tables

_SESSION_KEYS = ["userid", "session_id"]


def propagate_section_labels(views: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Iteratively propagate sections from ``seed_labels`` until no more articles can be labelled.

    ``views`` holds each session's distinct ``content_id``, and ``seed_labels`` has ``content_id`` and ``section``.
    Returns one row per viewed article without a seed label. Only the articles labelled in one iteration (the
    frontier) vote in the next, because the neighbours of earlier articles have already been labelled.
    """
    with scratch_tables() as store:
        unlabelled_views = store(
            _exclude_articles(views, seed_labels), "unplaced_views"
        )
        unlabelled_articles = unlabelled_views.select("content_id").distinct()
        frontier, candidate_views, labels_by_iteration = seed_labels, views, []
        for iteration in count(1):
            with materialized(
                _count_session_votes(candidate_views, frontier), "ballots"
            ) as session_votes:
                new_labels = store(
                    _select_top_sections(unlabelled_views, session_votes), "placements"
                )
            labels_by_iteration.append(
                new_labels.withColumn("found_in_round", F.lit(iteration).cast("long"))
            )
            if new_labels.isEmpty():
                break
            frontier, candidate_views = new_labels, unlabelled_views
            unlabelled_views = store(
                _exclude_articles(unlabelled_views, new_labels), "unplaced_views"
            )
        inferred = unlabelled_articles.join(
            reduce(DataFrame.unionByName, labels_by_iteration), "content_id", "left"
        )
        columns = [
            "content_id",
            "section AS inferred_section",
            "found_in_round",
            "support",
        ]
        return materialize(inferred.selectExpr(*columns), "inferred_sections")


def section_inference(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Infer a section, with its support, for each viewed article whose section is missing or Other."""
    plan = RunPlan.open(spark, data_dir, run_date)
    views = plan.audience.where(f"{IS_ARTICLE_VIEW} AND {HAS_SESSION}").select(
        *_SESSION_KEYS, "content_id"
    )
    seed_labels = plan.section_lookup.where(
        F.col("section") != OTHER
    ).withColumnRenamed("content_key", "content_id")
    with materialized(views.distinct(), "session_views") as session_views:
        return propagate_section_labels(session_views, seed_labels)


def _exclude_articles(views: DataFrame, articles: DataFrame) -> DataFrame:
    return lookup_join(
        views, articles, ["content_id"], "left_anti", spread_by=_SESSION_KEYS
    )


def _count_session_votes(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``votes`` per session and section.

    Summing shared sessions over an article's neighbours is equivalent to summing neighbours over its
    sessions. Pre-aggregating each session to a count per section therefore avoids generating article pairs.
    """
    votes = lookup_join(views, labels, ["content_id"], spread_by=_SESSION_KEYS)
    return votes.groupBy(*_SESSION_KEYS, "section").agg(F.count("*").alias("votes"))


def _select_top_sections(
    unlabelled_views: DataFrame, session_votes: DataFrame
) -> DataFrame:
    """Select the section with the highest support for each unlabelled article viewed in a session with votes."""
    support = (
        lookup_join(
            unlabelled_views, session_votes, _SESSION_KEYS, spread_by=["content_id"]
        )
        .groupBy("content_id", "section")
        .agg(F.sum("votes").alias("support"))
    )
    return top_n_per_group(
        support, ["content_id"], [F.desc("support"), F.asc("section")], 1
    ).drop("place")
