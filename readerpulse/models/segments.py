"""Audience segmentation: k-means clustering of readers by their share of reading per section."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE
from readerpulse.functions.phrases import sql_text
from readerpulse.operators.sections import (
    FAVOURITE_SECTION,
    section_names,
    section_weights,
)
from readerpulse.plans.run_plan import RunPlan
from readerpulse.storage.scratch import materialize

NUM_SEGMENTS = 6

# Profiles based on fewer articles are too noisy to cluster.
MIN_ARTICLES = 10

# K-means can converge to a poor local optimum, so fit it with this many seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 40


def section_profiles(weights: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Build a ``profile`` of reading shares across ``sections`` for each reader with at least ``MIN_ARTICLES``."""
    shares_sql = ", ".join(
        f"sum(if(section = {sql_text(name)}, weight, 0)) / sum(weight)"
        for name in sections
    )
    profiles = weights.groupBy("userid").agg(
        F.expr("sum(weight) AS articles"),
        F.expr(f"{FAVOURITE_SECTION} AS top_section"),
        F.expr(f"array({shares_sql}) AS profile"),
    )
    return profiles.where(F.col("articles") >= MIN_ARTICLES)


def assign_segments(profiles: DataFrame) -> DataFrame:
    """Add each reader's ``segment`` and the Euclidean ``distance`` from their profile to its centroid."""
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS segment", "0D AS distance")
    features = profiles.withColumn("features", array_to_vector("profile"))
    predictions = _fit_best_kmeans(features).transform(features)
    # Safe to broadcast: one row for each of the six segments.
    centroids = predictions.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = "zip_with(profile, mean, (share, centre) -> pow(share - centre, 2))"
    return predictions.join(F.broadcast(centroids), "segment").selectExpr(
        *profiles.columns,
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x)) AS distance",
    )


def reader_segments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster readers of at least ten articles into six k-means segments by their share of reading per section."""
    plan = RunPlan.open(spark, data_dir, run_date)
    profiles = section_profiles(
        section_weights(plan.placed_hits), section_names(plan.inputs.product_rules)
    )
    return assign_segments(materialize(profiles, "section_profiles")).drop("profile")


def _fit_best_kmeans(features: DataFrame) -> KMeansModel:
    # Spark's block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        solver="row",
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="segment",
    )
    models = [kmeans.setSeed(seed).fit(features) for seed in range(NUM_INITIALIZATIONS)]
    return min(models, key=lambda model: model.summary.trainingCost)
