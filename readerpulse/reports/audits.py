"""Data quality audits of the weekly run's feeds and rules: dropped, late, duplicate and misclassified records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, TWELVE_WEEKS, USAGE_DAYS, WEEK
from readerpulse.functions.accounts import is_active, is_paid_contract, start_date
from readerpulse.functions.calendar import days_between, is_in_day_range
from readerpulse.functions.hits import VALID_DWELL_SECS
from readerpulse.functions.phrases import first_match
from readerpulse.functions.sections import CATALOGUE_RULES, OTHER, TABLET_RULES
from readerpulse.operators.audience import flag_listed_products
from readerpulse.operators.joins import prefilter
from readerpulse.operators.percentiles import exact_percentiles
from readerpulse.operators.sections import catalogue_section_names, tablet_section_names
from readerpulse.operators.timelines import fill_gaps
from readerpulse.operators.usage import ACTIVE_DAYS_IN_WEEK, USER_WEEK_KEYS
from readerpulse.plans.run_plan import RunPlan
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.scratch import materialize
from readerpulse.storage.warehouse import Warehouse

# An account is abnormal if its weekly hits exceed median * multiple, or the week's total traffic / divisor.
ABNORMAL_MEDIAN_MULTIPLE = 20
ABNORMAL_TRAFFIC_DIVISOR = 20

NO_PHRASE = "none"
SECONDS_PER_DAY = 86_400


def activity_drop_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the raw hits kept and dropped per day, by drop reason.

    Dropped hits that fall within the date range are written to the ``activity_quarantine`` table.
    """
    inputs = Inputs(spark, data_dir)
    inputs.check("activity")
    reason = (
        F.when(
            ~is_in_day_range("activity_date", USAGE_DAYS, run_date), "outside_window"
        )
        .when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("product"), "no_product")
        .when(~F.col("is_listed"), "unlisted_product")
        .otherwise("kept")
    )
    flagged_hits = flag_listed_products(
        inputs.activity, inputs.product_rules, F.lower("product"), "is_listed"
    )
    hits = flagged_hits.withColumn("reason", reason).drop("is_listed")

    rejected_hits = hits.where(
        is_in_day_range("activity_date", USAGE_DAYS, run_date)
    ).where("reason != 'kept'")
    Warehouse(spark, output_dir).replace("activity_quarantine", rejected_hits)

    return hits.groupBy("activity_date", "reason").agg(
        F.expr("count(*) AS hits"),
        F.expr("count(*) - count(DISTINCT hit_id) AS repeated_hits"),
        F.expr(f"count_if({VALID_DWELL_SECS} IS NULL) AS untimed_hits"),
    )


def snapshot_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a data quality status to each day of the account feed, so a bad shard is not mistaken for churn.

    A day is 'doubled' if at least 25% of its rows are duplicates, and 'short' if its active subscriber
    count is below 80% of the maximum over the previous seven days.
    """
    snapshots = Inputs(spark, data_dir).snapshots
    occurrences = F.col("count")
    is_eligible = is_paid_contract()
    count_exprs = {
        "row_count": F.sum(occurrences),
        "repeated_rows": F.sum(occurrences - 1),
        "ineligible_rows": F.sum(F.when(is_eligible, 0).otherwise(occurrences)),
        "unreadable_dates": F.sum(
            F.when(is_eligible & start_date().isNull(), occurrences).otherwise(0)
        ),
        "active_subscribers": F.count_distinct(
            F.when(is_eligible & is_active(), F.col("cpn"))
        ),
    }
    distinct_rows = snapshots.groupBy(*snapshots.columns).count()
    daily_counts = distinct_rows.groupBy("dt").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    # There is only one row per calendar day from here on, so unpartitioned windows are safe.
    prior_week_max = F.max("active_subscribers").over(
        Window.orderBy("dt").rowsBetween(-7, -1)
    )
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(4 * F.col("repeated_rows") >= F.col("row_count"), "doubled")
        .when(5 * F.col("active_subscribers") < 4 * prior_week_max, "short")
        .otherwise("ok")
    )
    return fill_gaps(daily_counts, [], "dt", list(count_exprs)).withColumn(
        "verdict", status
    )


def unlisted_products(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return products that have signed-in traffic but are missing from the product list.

    ``hidden_subscribers`` counts their paying users who appear inactive because they have no listed-product hits.
    """
    plan = RunPlan.open(spark, data_dir, run_date)
    rules = plan.inputs.product_rules
    signed_in_hits = (
        plan.inputs.activity.where(
            is_in_day_range("activity_date", USAGE_DAYS, run_date)
        )
        .selectExpr(
            "customer_id AS userid", "lower(product) AS product_name", "activity_date"
        )
        .dropna()
    )
    # Group all listed products under a null name, so the same pass also finds users with listed-product hits.
    products_by_user = materialize(
        flag_listed_products(signed_in_hits, rules, F.col("product_name"), "is_listed")
        .groupBy(F.expr("if(is_listed, NULL, product_name) AS product_name"), "userid")
        .agg(
            F.count("*").alias("hits"),
            F.min("activity_date").alias("first_seen"),
            F.max("activity_date").alias("last_seen"),
        ),
        "products_by_user",
    )
    hidden_subscribers = (
        plan.subscribers(TWELVE_WEEKS)
        .join(products_by_user.where("product_name IS NULL"), "userid", "left_anti")
        .selectExpr("userid", "true AS is_hidden")
    )
    products = (
        products_by_user.where("product_name IS NOT NULL")
        .join(hidden_subscribers, "userid", "left")
        .groupBy("product_name")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("is_hidden").alias("hidden_subscribers"),
        )
    )
    return flag_listed_products(
        products, rules, F.trim("product_name"), "listed_if_trimmed"
    )


def broken_timers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return user-weeks containing hits with a dwell time of a day or more. The run does not cap these values."""
    hits = RunPlan.open(spark, data_dir, run_date).audience.where(
        f"{VALID_DWELL_SECS} >= {SECONDS_PER_DAY}"
    )
    return hits.groupBy(*USER_WEEK_KEYS, "product_name").agg(
        F.expr("count(*) AS hits"),
        F.expr("max(time_spent_secs) AS longest_secs"),
        F.expr("min(hit_id) AS first_hit_id"),
    )


def section_coverage_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count hits per product by whether the section lookup maps them to one section, several or none."""
    plan = RunPlan.open(spark, data_dir, run_date)
    articles = plan.audience.groupBy(
        "product_name", "forced_section", "content_id"
    ).count()
    section_counts = plan.content_sections.groupBy(
        F.col("content_key").alias("content_id")
    ).agg(
        F.count("*").alias("sections"),
        F.bool_or(F.col("section") == OTHER).alias("is_other"),
    )
    coverage = (
        F.when(F.isnotnull("forced_section"), "forced")
        .when(F.isnull("content_id"), "no_id")
        .when(F.isnull("sections"), "unknown")
        .when(F.col("sections") > 1, "several")
        .when(F.col("is_other"), "other")
        .otherwise("single")
    )
    return (
        articles.join(section_counts, "content_id", "left")
        .groupBy("product_name", coverage.alias("coverage"))
        .agg(F.sum("count").alias("hits"), F.count("content_id").alias("articles"))
        .withColumn(
            "hit_share",
            F.col("hits") / F.sum("hits").over(Window.partitionBy("product_name")),
        )
    )


def section_rule_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the articles matching each section phrase, grouped by the phrase that takes precedence."""
    plan = RunPlan.open(spark, data_dir, run_date)
    web_matches = _phrase_matches(
        catalogue_section_names(plan.catalogue), CATALOGUE_RULES, "catalogue"
    )
    tablet_matches = _phrase_matches(
        tablet_section_names(plan.inputs.tablet_articles), TABLET_RULES, "reference"
    )
    return (
        web_matches.unionByName(tablet_matches)
        .groupBy("source", "phrase", "winning_phrase")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("content_key").alias("articles"),
        )
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return hit counts and their cumulative share by device and ingestion lag (days until first load)."""
    by_device = Window.partitionBy("device")
    cumulative_share = F.sum("hits").over(by_device.orderBy("lag_days")) / F.sum(
        "hits"
    ).over(by_device)
    return (
        RunPlan.open(spark, data_dir, run_date)
        .audience.groupBy("hit_id", "activity_date", "device")
        .agg(F.min("load_date").alias("arrival"))
        .groupBy("device", days_between("activity_date", "arrival").alias("lag_days"))
        .agg(F.count("*").alias("hits"))
        .withColumn("arrived_share", cumulative_share)
    )


def abnormal_accounts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return user-weeks whose traffic suggests a shared login or a bot.

    Outliers are detected from hit counts alone. Sessions and products are then counted only for those outliers.
    """
    hits = RunPlan.open(spark, data_dir, run_date).audience
    weekly_events = materialize(
        hits.groupBy(*USER_WEEK_KEYS).agg(F.count("*").alias("events")), "weekly_events"
    )
    # Small enough to broadcast: one row for each of the twelve weeks.
    baselines = exact_percentiles(
        weekly_events, ["period_active"], "events", {"median_events": 50}
    )
    abnormal_weeks = materialize(
        weekly_events.join(F.broadcast(baselines), "period_active").where(
            f"events > {ABNORMAL_MEDIAN_MULTIPLE} * median_events OR {ABNORMAL_TRAFFIC_DIVISOR} * events > total"
        ),
        "abnormal_weeks",
    )
    return (
        prefilter(hits, abnormal_weeks, USER_WEEK_KEYS)
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.expr(ACTIVE_DAYS_IN_WEEK).alias("active_days"),
            F.count_distinct("product_name").alias("products"),
        )
        .join(abnormal_weeks, USER_WEEK_KEYS)
        .withColumn("event_share", F.col("events") / F.col("total"))
        .select(
            *USER_WEEK_KEYS,
            "events",
            "sessions",
            "active_days",
            "products",
            "median_events",
            "event_share",
        )
    )


def threshold_drift(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each metric's user count and bin thresholds with the previous week's run.

    Bins are percentile-based, so all three stay populated even if a product drops or double-counts a metric.
    Such failures show up here instead. Changes are relative, and null if either run lacks the metric.
    """
    thresholds = RunPlan.open(
        spark, data_dir, run_date - WEEK, run_date
    ).metric_thresholds
    stat_columns = {
        "users": "users",
        "low": "metric_value_low_pct",
        "high": "metric_value_high_pct",
    }
    pivot_exprs = (
        F.expr(
            f"max({column}) FILTER (WHERE period_current = DATE '{day}') AS {prefix}{name}"
        )
        for name, column in stat_columns.items()
        for prefix, day in (("previous_", run_date - WEEK), ("", run_date))
    )
    return (
        thresholds.groupBy("product_usage_duration", "product", "metric_name")
        .agg(*pivot_exprs)
        .selectExpr(
            "*",
            *(
                f"{name} / previous_{name} - 1 AS {name}_change"
                for name in stat_columns
            ),
        )
    )


def _phrase_matches(
    section_names: DataFrame, rules: Sequence[tuple[str, str]], source: str
) -> DataFrame:
    """Explode each article row into one row per phrase in its section name, or one 'none' row if unmatched."""
    phrases = [phrase for phrase, _ in rules]
    return (
        section_names.withColumn(
            "winning_phrase", first_match("name", zip(phrases, phrases), NO_PHRASE)
        )
        .withColumn("phrase", F.explode(F.lit([*phrases, NO_PHRASE])))
        .where(
            f"if(phrase = '{NO_PHRASE}', phrase = winning_phrase, contains(name, phrase))"
        )
        .select(
            F.lit(source).alias("source"), "phrase", "winning_phrase", "content_key"
        )
    )
