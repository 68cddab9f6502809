"""Section recommendations from a linear item-to-item model (Steck, 'Embarrassingly Shallow Autoencoders', 2019)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, FOUR_WEEKS
from readerpulse.functions.phrases import sql_text
from readerpulse.operators.grouping import count_shared_users
from readerpulse.operators.periods import filter_to_window_weeks
from readerpulse.operators.ranking import top_n_per_group
from readerpulse.operators.sections import (
    assign_hit_sections,
    section_names,
    section_weights,
)
from readerpulse.plans.run_plan import RunPlan
from readerpulse.storage.scratch import materialize

NUM_RECOMMENDATIONS = 3

# Measured in readers: a pair of sections needs roughly this many shared readers to get a meaningful weight.
_L2_PENALTY = 200.0


@dataclass(frozen=True)
class SectionModel:
    """Item-to-item model: reading ``sections[i]`` adds ``weights[i, j]`` to the score of ``sections[j]``."""

    sections: list[str]
    weights: np.ndarray


def train_section_model(
    interactions: DataFrame, known_sections: Sequence[str]
) -> SectionModel:
    """Fit a ridge regression that predicts whether each section is read from the other sections read.

    Training only needs the section co-occurrence counts, so just a few hundred values are collected.
    """
    pairs = count_shared_users(interactions, "section", known_sections).collect()
    sections = sorted({pair.item_a for pair in pairs})
    cooccurrence = np.zeros((len(sections), len(sections)))
    for pair in pairs:
        cooccurrence[sections.index(pair.item_a), sections.index(pair.item_b)] = (
            pair.users
        )
    precision = np.linalg.inv(cooccurrence + _L2_PENALTY * np.eye(len(sections)))
    return SectionModel(
        sections, np.eye(len(sections)) - precision / np.diag(precision)
    )


def recommend_sections(interactions: DataFrame, model: SectionModel) -> DataFrame:
    """Return the top-scoring unread sections for each reader."""
    if not model.sections:
        return interactions.limit(0).selectExpr(
            "userid", "1L AS place", "section", "0D AS score"
        )
    sections_sql = ", ".join(map(sql_text, model.sections))
    scores_sql = ", ".join(
        f"if(bool_or(position = {section_index}), NULL, sum({_array_literal_sql(weights)}[position]))"
        for section_index, weights in enumerate(model.weights.T)
    )
    candidates = (
        interactions.selectExpr(
            "userid",
            f"int(array_position(array({sections_sql}), section)) - 1 AS position",
        )
        .where("position >= 0")
        .groupBy("userid")
        .agg(
            F.expr(
                f"map_from_arrays(array({sections_sql}), array({scores_sql})) AS scores"
            )
        )
        .selectExpr("userid", "explode(scores) AS (section, score)")
        .where("score IS NOT NULL")
    )
    top_sections = top_n_per_group(
        candidates, ["userid"], [F.desc("score"), F.asc("section")], NUM_RECOMMENDATIONS
    )
    return top_sections.select("userid", "place", "section", "score")


def section_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend up to three unread sections per reader, based on co-occurrence in the last four weeks."""
    plan = RunPlan.open(spark, data_dir, run_date)
    section_hits = assign_hit_sections(
        filter_to_window_weeks(plan.audience, FOUR_WEEKS, plan.run_dates),
        plan.section_lookup,
    )
    interactions = materialize(
        section_weights(section_hits).select("userid", "section"), "sections_read"
    )
    return recommend_sections(
        interactions,
        train_section_model(interactions, section_names(plan.inputs.product_rules)),
    )


def _array_literal_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
