"""Acquisition reports: subscription attribution and identity stitching of anonymous hits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, NO_USAGE, USAGE_DAYS
from readerpulse.functions.calendar import week_ending, is_in_day_range
from readerpulse.functions.hits import HAS_SESSION, IS_VIEW, VALID_DWELL_SECS
from readerpulse.operators.audience import listed_hits, flag_listed_products
from readerpulse.operators.joins import prefilter
from readerpulse.operators.sections import content_sections, assign_hit_sections
from readerpulse.operators.usage import USER_WEEK_KEYS
from readerpulse.plans.run_plan import OverallRunPlan
from readerpulse.reports.subscriptions import spells
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.scratch import materialize

# Attribution lookback window, in days before the subscription starts.
ATTRIBUTION_DAYS = 14


def subscription_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new or returning subscription to the sections viewed in the two weeks before it started.

    A touch is a day on which a section was viewed. Each subscription's unit of credit is split under three models:
    linear (all touches), first-touch (the first day's) and last-touch (the last day's). Subscriptions from the
    first two weeks of snapshots are excluded, since their true start date may be earlier.
    """
    inputs = Inputs(spark, data_dir)
    first_snapshot_date = inputs.snapshots.agg(F.min("dt")).scalar()
    new_spells = spells(inputs.snapshots).where(
        F.datediff("spell_start", first_snapshot_date) >= ATTRIBUTION_DAYS
    )
    starts = materialize(
        new_spells.selectExpr("userid", "spell_start", "spell_number > 1 AS is_return"),
        "spell_starts",
    )

    views = prefilter(
        listed_hits(inputs.activity, inputs.product_rules).where(IS_VIEW),
        starts,
        ["userid"],
    )
    lookup = materialize(
        content_sections(inputs.catalogue, inputs.tablet_articles), "content_sections"
    )
    touches = (
        assign_hit_sections(views, lookup)
        .selectExpr("userid AS reader", "activity_date", "final_section")
        .distinct()
    )
    join_condition = f"reader = userid AND datediff(spell_start, activity_date) BETWEEN 1 AND {ATTRIBUTION_DAYS}"

    spell_window = Window.partitionBy("userid", "spell_start")
    touch_date = F.col("activity_date")
    weights = {
        "even": F.lit(1),
        "first": touch_date.eqNullSafe(F.min(touch_date).over(spell_window)).cast(
            "int"
        ),
        "last": touch_date.eqNullSafe(F.max(touch_date).over(spell_window)).cast("int"),
    }
    return (
        starts.join(touches, F.expr(join_condition), "left")
        .withColumns(weights)
        .withColumns(
            {model: F.col(model) / F.sum(model).over(spell_window) for model in weights}
        )
        .fillna(NO_USAGE, "final_section")
        .groupBy("is_return", "final_section")
        .agg(
            F.count_distinct("userid", "spell_start").alias("spells"),
            *(F.sum(model).alias(f"{model}_credit") for model in weights),
        )
    )


def signin_stitching(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the weekly usage each reader would gain if their hits before sign-in were attributed to them.

    Each anonymous hit is assigned to the next signed-in user in its session, at the same second or later.
    """
    plan = OverallRunPlan.open(spark, data_dir, run_date)
    activity = plan.inputs.activity.where(
        is_in_day_range("activity_date", USAGE_DAYS, run_date)
    )
    hits = flag_listed_products(
        activity, plan.inputs.product_rules, F.lower("product"), "is_listed"
    ).where("is_listed")
    hits = hits.withColumn(
        "period_active", week_ending("activity_date")
    ).withColumnRenamed("customer_id", "userid")
    count_exprs = [
        F.expr("count(*) AS events"),
        F.expr(f"count_if({IS_VIEW}) AS views"),
    ]

    grouped = hits.where(f"userid IS NULL AND {HAS_SESSION}").groupBy(
        "session_id", "hit_time", "period_active"
    )
    anonymous = materialize(
        grouped.agg(*count_exprs, F.expr(f"sum({VALID_DWELL_SECS}) AS secs")),
        "anonymous_hits",
    )
    signed_in = prefilter(
        hits.where(f"userid IS NOT NULL AND {HAS_SESSION}"), anonymous, ["session_id"]
    )
    stitched_usage = (
        with_next_userid(anonymous, signed_in)
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS gained_{name}")
                for name in ("events", "views", "secs")
            )
        )
    )
    baseline_usage = plan.usage_master.select(*USER_WEEK_KEYS, "events", "views")
    return baseline_usage.join(stitched_usage, USER_WEEK_KEYS, "right").fillna(
        0, ["events", "views"]
    )


def with_next_userid(anonymous: DataFrame, signed_in: DataFrame) -> DataFrame:
    """Backfill ``userid`` on anonymous rows from the session's next signed-in hit, dropping unmatched rows.

    Sessions are partitioned by hour to avoid skew, since a whole institution may share one session.
    Rows with no match within their hour fall back to the first signed-in user in the session's later hours.
    """
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01 00:00:00', hit_time)")
    session_users = signed_in.groupBy("session_id", "hit_time").agg(
        F.min("userid").alias("userid")
    )
    hits = anonymous.unionByName(session_users, allowMissingColumns=True).withColumn(
        "hour", hour
    )
    sign_in = F.expr("if(userid IS NULL, NULL, struct(hit_time, userid))")
    hour_window = Window.partitionBy("session_id", "hour").orderBy(F.desc("hit_time"))
    timeline = materialize(
        hits.withColumn("next", F.min(sign_in).over(hour_window)), "session_hours"
    )

    later_hours = (
        Window.partitionBy("session_id")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_sign_ins = timeline.groupBy("session_id", "hour").agg(
        F.min("next").alias("opening")
    )
    fallbacks = first_sign_ins.select(
        "session_id", "hour", F.min("opening").over(later_hours).alias("later")
    )
    joined = timeline.where("userid IS NULL").join(fallbacks, ["session_id", "hour"])
    return joined.selectExpr(
        *anonymous.columns, "coalesce(next, later).userid AS userid"
    ).dropna(subset="userid")
