"""Filters activity to the audience: hits from signed-in readers on listed products."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.config import USAGE_DAYS
from readerpulse.functions.calendar import is_weekend, week_ending, week_offset
from readerpulse.functions.devices import device, device_type
from readerpulse.operators.joins import broadcast_if_small
from readerpulse.operators.periods import expand_to_runs


def listed_hits(activity: DataFrame, product_rules: DataFrame) -> DataFrame:
    """Filter batch or streaming activity to signed-in hits on listed products, regardless of date.

    Renames ``customer_id`` to ``userid``. Adds ``period_active`` (the week-ending Sunday), the lower-cased
    ``product_name``, and the product's ``forced_section``, ``device`` and ``device_type``. Devices are
    classified once per listed product rather than once per hit.
    """
    products = broadcast_if_small(product_rules).withColumns(
        {"device": device("product_name"), "device_type": device_type("product_name")}
    )
    # Make the join key non-nullable; otherwise the join's null check evaluates lower() a second time per hit.
    product_name = F.expr("lower(coalesce(product, ''))")
    return (
        activity.where("customer_id IS NOT NULL AND product IS NOT NULL")
        .withColumnRenamed("customer_id", "userid")
        .withColumns(
            {
                "product_name": product_name,
                "period_active": week_ending("activity_date"),
            }
        )
        .join(products, "product_name")
    )


def audience(
    activity: DataFrame, product_rules: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the :func:`listed_hits` in each run's twelve usage weeks, with a week offset and weekend flag."""
    hits = expand_to_runs(
        listed_hits(activity, product_rules), "activity_date", USAGE_DAYS, run_dates
    )
    return hits.withColumns(
        {
            "roll_cont_weeks": week_offset("period_current", "period_active"),
            "is_weekend": is_weekend("activity_date"),
        }
    )


def flag_listed_products(
    df: DataFrame, product_rules: DataFrame, product_name: Column, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``product_name`` is a listed product, keeping all rows."""
    products = broadcast_if_small(product_rules).select(
        F.col("product_name").alias("_listed_name")
    )
    return (
        df.join(products, product_name == F.col("_listed_name"), "left")
        .withColumn(flag_col, F.col("_listed_name").isNotNull())
        .drop("_listed_name")
    )
