"""Readership reports: reach, reading habits, sessions, section affinity and top articles."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, METRICS, NO_USAGE, USAGE_DAYS, WEEK
from readerpulse.functions.hits import (
    HAS_SESSION,
    IS_ARTICLE_VIEW,
    IS_SEARCH_VIEW,
    IS_VIEW,
    VALID_DWELL_SECS,
)
from readerpulse.operators.audience import listed_hits
from readerpulse.operators.grouping import count_shared_users, with_total_rows
from readerpulse.operators.periods import distinct_keys_per_window
from readerpulse.operators.ranking import top_n_per_group
from readerpulse.operators.sections import (
    FAVOURITE_SECTION,
    assign_hit_sections,
    section_weights,
)
from readerpulse.operators.timelines import fill_gaps
from readerpulse.plans.run_plan import OverallRunPlan, RunPlan
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.scratch import materialize

ROLLING_SPANS = (1, 7, 28)
TOP_ARTICLES = 10


def bin_migration(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count readers' transitions between all-product bins from the previous week's run to this one."""
    metrics_wide = OverallRunPlan.open(
        spark, data_dir, run_date - WEEK, run_date
    ).metrics_wide
    bins_sql = ", ".join(
        f"if({metric.prefix}_value > 0, {metric.prefix}_cat, NULL)"
        for metric in METRICS
    )
    metric_names = F.lit([metric.name for metric in METRICS])
    is_current = F.col("period_current") == run_date
    from_bin_keys = ["product_usage_duration", "metric_name", "from_bin"]
    return (
        metrics_wide.withColumn("bins", F.expr(f"array({bins_sql})"))
        .groupBy("userid", "product_usage_duration")
        .agg(
            F.first(F.when(~is_current, F.col("bins")), ignorenulls=True).alias(
                "before"
            ),
            F.first(F.when(is_current, F.col("bins")), ignorenulls=True).alias("after"),
        )
        .select("*", F.posexplode(metric_names).alias("position", "metric_name"))
        .withColumns(
            {
                "from_bin": F.get("before", "position"),
                "to_bin": F.get("after", "position"),
            }
        )
        .dropna(how="all", subset=["from_bin", "to_bin"])
        .fillna(NO_USAGE)
        .groupBy(*from_bin_keys, "to_bin")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share",
            F.col("users") / F.sum("users").over(Window.partitionBy(*from_bin_keys)),
        )
    )


def product_overlap(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the audience overlap and Jaccard index for each pair of listed products in each window."""
    plan = RunPlan.open(spark, data_dir, run_date)
    # Safe to collect: the product list is configuration and does not grow with the audience.
    products = [rule.product_name for rule in plan.inputs.product_rules.collect()]
    audiences = distinct_keys_per_window(plan.audience, ["userid", "product_name"])

    def audience_size(product_column: str) -> Column:
        # A product's largest overlap is with itself, so the maximum equals its audience size.
        return F.max("users").over(
            Window.partitionBy("product_usage_duration", product_column)
        )

    return (
        count_shared_users(
            audiences, "product_name", products, by=["product_usage_duration"]
        )
        .withColumns(
            {"users_a": audience_size("item_a"), "users_b": audience_size("item_b")}
        )
        .where("item_a < item_b")
        .selectExpr(
            "product_usage_duration",
            "item_a AS product_a",
            "item_b AS product_b",
            "users_a",
            "users_b",
            "users AS users_both",
            "users / (users_a + users_b - users) AS jaccard",
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1, 7 and 28-day active users per device and date, and stickiness (daily / 28-day users).

    On each date, a user is counted once, via their latest active day. Each active day therefore only needs the
    gap to the user's next one, and the counts per gap are exploded across dates instead of the per-user rows.
    """
    inputs = Inputs(spark, data_dir)
    max_span = max(ROLLING_SPANS)
    hits = listed_hits(inputs.activity, inputs.product_rules)
    next_active_day = F.lead("activity_date").over(
        Window.partitionBy("userid", "device").orderBy("activity_date")
    )
    # An unpartitioned window is safe here: its input is already aggregated by device, date and gap.
    global_window = Window.partitionBy()
    gap_counts = (
        with_total_rows(
            hits.select("userid", "device", "activity_date")
            .distinct()
            .repartition("userid"),
            "device",
        )
        .withColumn(
            "gap",
            F.least(F.datediff(next_active_day, "activity_date"), F.lit(max_span)),
        )
        .where("gap > 0")
        .groupBy("device", "activity_date", "gap")
        .count()
        .withColumn("first_day", F.min("activity_date").over(global_window))
        .withColumn("last_day", F.max("activity_date").over(global_window))
    )
    count_exprs = {
        f"users_{span}d": f"sum(if(age < {span}, count, 0))" for span in ROLLING_SPANS
    }
    counts = (
        gap_counts.withColumn(
            "age",
            F.expr(
                "explode(sequence(0, least(gap - 1, datediff(last_day, activity_date))))"
            ),
        )
        .groupBy(
            "device",
            "first_day",
            "last_day",
            F.expr("activity_date + age AS activity_date"),
        )
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    series = fill_gaps(
        counts,
        ["device"],
        "activity_date",
        list(count_exprs),
        F.col("first_day"),
        F.col("last_day"),
    )
    return series.withColumn(
        "stickiness", F.try_divide("users_1d", f"users_{max_span}d")
    )


def session_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize each reader's sessions: start and end times, depth, entry article, search views and dwell time."""
    article_id_sql = f"if({IS_ARTICLE_VIEW}, content_id, NULL)"
    article_view_sql = (
        f"if({IS_ARTICLE_VIEW}, struct(hit_time, hit_id, content_id), NULL)"
    )
    return (
        RunPlan.open(spark, data_dir, run_date)
        .audience.where(HAS_SESSION)
        .groupBy("userid", "session_id")
        .agg(
            F.expr("min(hit_time) AS started"),
            F.expr("max(hit_time) AS ended"),
            F.expr("count(*) AS events"),
            F.expr(f"count_if({IS_VIEW}) AS views"),
            F.expr(f"count_if({IS_SEARCH_VIEW}) AS search_views"),
            F.expr(f"count(DISTINCT {article_id_sql}) AS articles"),
            F.expr(f"min({article_view_sql}).content_id AS entry_article"),
            F.expr(f"coalesce(sum({VALID_DWELL_SECS}), 0) AS dwell_secs"),
        )
        .withColumn("is_bounce", F.col("views") <= 1)
    )


def reading_streaks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each reader's streaks of consecutive active days and longest gap over the twelve weeks.

    A single aggregation encodes a reader's hits as a bit string such as '0111001', with one bit per day.
    """
    num_days = USAGE_DAYS.oldest - USAGE_DAYS.newest + 1
    bits_per_word = 60
    bitmap_words = [
        f"lpad(bin(bit_or(if(age div {bits_per_word} = {word_index}, shiftleft(1L, age % {bits_per_word}), 0))),"
        f" {bits_per_word}, '0')"
        for word_index in reversed(range(math.ceil(num_days / bits_per_word)))
    ]
    return (
        RunPlan.open(spark, data_dir, run_date)
        .audience.withColumn(
            "age", F.datediff(F.lit(USAGE_DAYS.last_day(run_date)), "activity_date")
        )
        .groupBy("userid")
        .agg(F.expr(f"right(concat({', '.join(bitmap_words)}), {num_days}) AS diary"))
        .selectExpr("*", "regexp_extract_all(diary, '1+', 0) AS runs")
        .selectExpr(
            "userid",
            "bigint(length(replace(diary, '0'))) AS active_days",
            "bigint(size(runs)) AS streaks",
            "bigint(length(array_max(runs))) AS longest_streak",
            f"DATE '{USAGE_DAYS.first_day(run_date)}' + instr(diary, array_max(runs)) - 1 AS longest_start",
            f"bigint({num_days} - length(trim(TRAILING '1' FROM diary))) AS current_streak",
            "bigint(length(array_max(split(trim(BOTH '0' FROM diary), '1')))) AS longest_gap",
        )
    )


def top_articles_by_section(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top ten articles by distinct readers for each section and week."""
    plan = RunPlan.open(spark, data_dir, run_date)
    keys = ["period_active", "final_section"]
    articles = (
        assign_hit_sections(plan.audience.where(IS_ARTICLE_VIEW), plan.section_lookup)
        .groupBy(*keys, "content_id")
        .agg(F.count_distinct("userid").alias("readers"), F.sum("hits").alias("views"))
    )
    ranked = top_n_per_group(
        articles,
        keys,
        [F.desc("readers"), F.desc("views"), F.asc("content_id")],
        TOP_ARTICLES,
    )
    return ranked.select(*keys, "place", "content_id", "readers", "views")


def section_affinity(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each reader's top section, its lift over the overall share, and their section entropy."""
    weights = materialize(
        section_weights(RunPlan.open(spark, data_dir, run_date).placed_hits), "weights"
    )
    # Small enough to broadcast: one row per standard or forced section.
    section_shares = (
        weights.groupBy(F.col("section").alias("top_section"))
        .agg(F.sum("weight").alias("weight"))
        .select("top_section", F.expr("weight / sum(weight) OVER () AS overall_share"))
    )
    return (
        weights.withColumn(
            "articles", F.sum("weight").over(Window.partitionBy("userid"))
        )
        .groupBy("userid")
        .agg(
            F.expr("sum(weight) AS articles"),
            F.expr("count(*) AS sections"),
            F.expr(f"{FAVOURITE_SECTION} AS top_section"),
            F.expr("max(weight) / sum(weight) AS top_share"),
            F.expr("sum(weight / articles * log2(articles / weight)) AS entropy"),
        )
        .join(F.broadcast(section_shares), "top_section")
        .withColumn("top_index", F.col("top_share") / F.col("overall_share"))
        .select(
            "userid",
            "articles",
            "sections",
            "top_section",
            "top_share",
            "top_index",
            "entropy",
        )
    )
