"""Subscription lifecycle reports: spells, weekly movement, cohorts, pack migration, survival and entitlement."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, USAGE_DAYS, DayRange
from readerpulse.functions.accounts import PAID_PACK_TYPES
from readerpulse.functions.calendar import (
    days_between,
    explode_weeks,
    week_ending,
    is_in_day_range,
)
from readerpulse.functions.hits import IS_VIEW
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.outcomes import (
    filter_active_snapshots,
    filter_eligible_snapshots,
    pack_weeks,
    subscriber_weeks,
)
from readerpulse.operators.timelines import as_of_join, fill_gaps, sessionize_intervals
from readerpulse.operators.usage import USER_WEEK_KEYS, count_active_days
from readerpulse.plans.run_plan import RunPlan
from readerpulse.sources.inputs import Inputs

# A spell ends after this many consecutive days without an active contract. Shorter gaps may be missing shards.
SPELL_BREAK_DAYS = 7

# A snapshot is valid on its own date and for this many days afterwards.
SNAPSHOT_VALID_DAYS = 6

# Number of weeks of activity to compare before and after a pack migration.
WEEKS_AROUND_MOVE = 2

# A churner counts as won back if they reactivate within this many weeks after their first lapsed week.
WIN_BACK_WEEKS = 4


def spells(snapshots: DataFrame) -> DataFrame:
    """Sessionize snapshots into continuous subscription periods (spells) per subscriber.

    A gap long enough to end a spell cannot fit within a calendar week, so days are pre-aggregated to weeks.
    """
    active_weeks = (
        filter_active_snapshots(snapshots)
        .groupBy(
            "userid", week_ending("dt").alias("period_active"), "print_or_digi_flag"
        )
        .agg(
            F.expr("min(dt) AS first_day"),
            F.expr("max(dt) AS last_day"),
            F.expr("bit_or(shiftleft(1, weekday(dt))) AS day_mask"),
        )
        .repartition("userid")
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr("bit_count(bit_or(day_mask)) AS active_days"),
            F.expr(
                "max(struct(-unix_date(first_day) AS earliness, print_or_digi_flag AS mpc_type)) AS opening"
            ),
        )
    )
    previous_end = F.lag("spell_end").over(
        Window.partitionBy("userid").orderBy("spell_number")
    )
    return (
        sessionize_intervals(
            active_weeks, "userid", "first_day", "last_day", SPELL_BREAK_DAYS
        )
        .groupBy("userid", F.col("run_number").alias("spell_number"))
        .agg(
            F.expr("min(first_day) AS spell_start"),
            F.expr("max(last_day) AS spell_end"),
            F.expr("sum(active_days) AS active_days"),
            F.expr("max(opening).mpc_type AS mpc_type"),
        )
        .select(
            "userid",
            "spell_number",
            "spell_start",
            "spell_end",
            "active_days",
            (days_between(previous_end, "spell_start") - 1).alias("days_away"),
            "mpc_type",
        )
        .withColumn(
            "is_ended", F.col("spell_end") <= _feed_end(snapshots) - SPELL_BREAK_DAYS
        )
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's continuous subscription periods, showing churn and reactivation."""
    return spells(Inputs(spark, data_dir).snapshots)


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves by pack type for spells with an observed start. Ongoing spells are right-censored."""
    snapshots = Inputs(spark, data_dir).snapshots
    by_duration = Window.partitionBy("mpc_type").orderBy("duration_days")
    by_duration_desc = Window.partitionBy("mpc_type").orderBy(F.desc("duration_days"))
    return (
        spells(snapshots)
        .where(F.col("spell_start") >= _feed_start(snapshots) + SPELL_BREAK_DAYS)
        .groupBy(
            "mpc_type",
            (days_between("spell_start", "spell_end") + 1).alias("duration_days"),
        )
        .agg(
            F.expr("count_if(is_ended) AS ended"),
            F.expr("count_if(NOT is_ended) AS censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("ended") + F.col("censored")).over(by_duration_desc)
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(by_duration),
        )
        .select("mpc_type", "duration_days", "at_risk", "ended", "censored", "survival")
    )


def weekly_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each week's subscriber base into retained, joined, returned and churned counts."""
    snapshots = Inputs(spark, data_dir).snapshots
    previous_week = F.lag("period_active").over(
        Window.partitionBy("userid").orderBy("period_active")
    )
    counts = (
        subscriber_weeks(pack_weeks(snapshots))
        .withColumn("days_since", F.datediff("period_active", previous_week))
        .groupBy("period_active")
        .agg(
            F.expr("count(*) AS subscribers"),
            F.expr("count_if(days_since = 7) AS retained"),
            F.expr("count_if(days_since IS NULL) AS joined"),
            F.expr("count_if(days_since > 7) AS returned"),
        )
    )
    date_bounds = snapshots.agg(
        F.min("dt").alias("first_day"), F.max("dt").alias("last_day")
    )
    date_spine = date_bounds.select(
        explode_weeks("first_day", "last_day").alias("period_active")
    )
    # There is only one row per calendar week, so an unpartitioned window is safe.
    previous_subscribers = F.lag("subscribers", 1, 0).over(
        Window.orderBy("period_active")
    )
    return (
        date_spine.join(counts, "period_active", "left")
        .fillna(0)
        .withColumn("churned", previous_subscribers - F.col("retained"))
        .withColumn("churn_rate", F.expr("try_divide(churned, churned + retained)"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly signup cohort's paying subscribers per week, and how many of them have reading activity.

    The feed's first week is excluded as a cohort because it includes everyone who joined earlier.
    """
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.snapshots
    counts = (
        subscriber_weeks(pack_weeks(snapshots))
        .withColumn(
            "cohort_week", F.min("period_active").over(Window.partitionBy("userid"))
        )
        .where(F.col("cohort_week") > week_ending(_feed_start(snapshots)))
        .join(
            count_active_days(listed_hits(inputs.activity, inputs.product_rules)),
            USER_WEEK_KEYS,
            "left",
        )
        .groupBy("cohort_week", "period_active")
        .agg(F.count("*").alias("subscribed"), F.count("active_days").alias("reading"))
        .withColumn("last_week", week_ending(_feed_end(snapshots)))
    )
    series = fill_gaps(
        counts,
        ["cohort_week"],
        "period_active",
        ["subscribed", "reading"],
        last=F.col("last_week"),
        step_days=7,
    )
    return series.withColumn(
        "cohort_size", F.max("subscribed").over(Window.partitionBy("cohort_week"))
    ).selectExpr(
        "cohort_week",
        "datediff(period_active, cohort_week) div 7 AS weeks_since",
        "cohort_size",
        "subscribed",
        "reading",
        "subscribed / cohort_size AS retention",
    )


def pack_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week pack migrations, with the users' mean active days in the weeks before and after."""
    inputs = Inputs(spark, data_dir)
    by_week = Window.partitionBy("userid").orderBy("period_active")
    migrations = (
        subscriber_weeks(pack_weeks(inputs.snapshots))
        .select(
            *USER_WEEK_KEYS,
            F.lag("period_active").over(by_week).alias("previous_week"),
            F.lag("mpc").over(by_week).alias("from_mpc"),
            F.col("mpc").alias("to_mpc"),
        )
        .where("datediff(period_active, previous_week) = 7 AND from_mpc != to_mpc")
    )
    migration_count_sql = "count_if(shift = 0)"
    return (
        migrations.withColumn(
            "shift",
            F.expr(f"explode(sequence(-{WEEKS_AROUND_MOVE}, {WEEKS_AROUND_MOVE}))"),
        )
        .withColumn("period_active", F.expr("period_active + 7 * shift"))
        .join(
            count_active_days(listed_hits(inputs.activity, inputs.product_rules)),
            USER_WEEK_KEYS,
            "left",
        )
        .fillna(0, "active_days")
        .groupBy("from_mpc", "to_mpc")
        .agg(
            F.expr(f"{migration_count_sql} AS moves"),
            F.expr("count(DISTINCT userid) AS users"),
            F.expr(
                f"sum(if(shift < 0, active_days, 0)) / {migration_count_sql} AS mean_days_before"
            ),
            F.expr(
                f"sum(if(shift > 0, active_days, 0)) / {migration_count_sql} AS mean_days_after"
            ),
        )
    )


def churn_win_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week win-back rate of weekly churners, by pack type and whether they kept reading.

    The churn label looks only one week ahead, so this measures how much churn is temporary. Lapses without
    a full four weeks of follow-up data are excluded.
    """
    inputs = Inputs(spark, data_dir)
    next_week = F.lead("period_active").over(
        Window.partitionBy("userid").orderBy("period_active")
    )
    lapses = (
        subscriber_weeks(pack_weeks(inputs.snapshots))
        .withColumn("weeks_away", F.datediff(next_week, "period_active") / 7 - 1)
        .withColumn("period_active", F.date_add("period_active", 7))
        .where("weeks_away IS DISTINCT FROM 0")
        .where(
            F.date_add("period_active", 7 * WIN_BACK_WEEKS)
            <= _feed_end(inputs.snapshots)
        )
    )
    is_won_back = f"weeks_away <= {WIN_BACK_WEEKS}"
    return (
        lapses.join(
            count_active_days(listed_hits(inputs.activity, inputs.product_rules)),
            USER_WEEK_KEYS,
            "left",
        )
        .groupBy("mpc_type", F.isnotnull("active_days").alias("kept_reading"))
        .agg(
            F.expr("count(*) AS lapses"),
            F.expr(f"count_if({is_won_back}) AS won_back"),
            F.expr(f"count_if({is_won_back}) / count(*) AS win_back_rate"),
            F.expr(f"avg(weeks_away) FILTER (WHERE {is_won_back}) AS mean_weeks_away"),
        )
    )


def usage_by_entitlement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate weekly traffic by device and entitlement (pack type, 'Inactive' or 'None') as of the activity date."""
    plan = RunPlan.open(spark, data_dir, run_date)
    # Encode entitlements as integer ranks so Spark can use a hash aggregate. Rank 0 means inactive.
    pack_types = sorted(PAID_PACK_TYPES)
    type_rank = F.array_position(F.lit(pack_types), F.col("print_or_digi_flag")).cast(
        "int"
    )
    daily_ranks = (
        filter_eligible_snapshots(plan.inputs.snapshots)
        .where(
            is_in_day_range(
                "dt",
                DayRange(USAGE_DAYS.oldest + SNAPSHOT_VALID_DAYS, USAGE_DAYS.newest),
                run_date,
            )
        )
        .groupBy("userid", F.col("dt").alias("activity_date"))
        .agg(F.max(F.when(F.col("is_active"), type_rank).otherwise(0)).alias("rank"))
    )
    daily_usage = plan.audience.groupBy("userid", "activity_date", "device").agg(
        F.expr("count(*) AS hits"), F.expr(f"count_if({IS_VIEW}) AS views")
    )
    entitlement = F.coalesce(
        F.get(F.lit(["Inactive", *pack_types]), "rank"), F.lit("None")
    )
    return (
        as_of_join(
            daily_usage,
            daily_ranks,
            "userid",
            "activity_date",
            "rank",
            SNAPSHOT_VALID_DAYS,
        )
        .groupBy(
            week_ending("activity_date").alias("period_active"),
            "device",
            entitlement.alias("entitlement"),
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("views").alias("views"),
            F.count_distinct("userid").alias("users"),
        )
    )


def _feed_start(snapshots: DataFrame) -> Column:
    return snapshots.agg(F.min("dt")).scalar()


def _feed_end(snapshots: DataFrame) -> Column:
    return snapshots.agg(F.max("dt")).scalar()
