"""Reproduces known bugs in the legacy weekly job, so new runs can be reconciled with migrated history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.config import ALL, ONE_WEEK
from readerpulse.functions.calendar import days_between

# Sections whose counts the legacy job dropped on days when the reader had no News hits.
SECTIONS_NEEDING_NEWS = ("Weekend", "World")


def drop_overall_dwell(usage: DataFrame) -> DataFrame:
    """Set dwell time to null on the all-product rows, where the legacy job never populated it."""
    return usage.withColumn(
        "dwell_mins", F.when(F.col("product") != ALL, F.col("dwell_mins"))
    )


def with_mislabelled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Relabel 84-day outcomes as one week, as the legacy job did. This duplicates most one-week rows."""
    return outcomes.replace(ALL, ONE_WEEK.label, "product_usage_duration")


def single_day_section_counts(section_hits: DataFrame) -> DataFrame:
    """Compute legacy section counts: only one day per week, and Weekend and World require a News hit that day."""
    user_day_keys = ["userid", "period_current", "roll_cont_weeks"]
    counts = (
        section_hits.withColumn(
            "roll_cont_weeks", days_between("activity_date", "period_current")
        )
        .where(F.weekday("activity_date") == F.weekday("period_current"))
        .groupBy(*user_day_keys, "final_section")
        .agg(F.count_distinct("content_id").alias("art_cnt"))
    )
    section = F.col("final_section")
    return (
        counts.withColumn(
            "read_news",
            F.bool_or(section == "News").over(Window.partitionBy(*user_day_keys)),
        )
        .where(F.col("read_news") | ~section.isin(*SECTIONS_NEEDING_NEWS))
        .drop("read_news")
    )
