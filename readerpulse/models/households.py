"""Group accounts that share device sessions to identify households and shared subscriptions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, ONE_WEEK
from readerpulse.functions.hits import HAS_SESSION
from readerpulse.operators.components import connected_components
from readerpulse.operators.joins import lookup_join, prefilter
from readerpulse.plans.run_plan import RunPlan
from readerpulse.storage.scratch import materialize


def build_session_edges(sessions: DataFrame) -> DataFrame:
    """Build edges from distinct (session, account) rows.

    Each account in a shared session is linked to the session's minimum ``userid``, which avoids generating all pairs.
    """
    valid_sessions = sessions.where(HAS_SESSION)
    shared_sessions = materialize(
        valid_sessions.groupBy("session_id")
        .agg(
            F.min("userid").alias("first_account"),
            F.max("userid").alias("last_account"),
        )
        .where("first_account != last_account")
        .drop("last_account"),
        "shared_sessions",
    )
    candidates = prefilter(valid_sessions, shared_sessions, ["session_id"])
    edges = lookup_join(
        candidates,
        shared_sessions,
        ["session_id"],
        spread_by=["userid"],
        hot_keys_from=valid_sessions,
    )
    return edges.selectExpr("userid AS a", "first_account AS b")


def linked_accounts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each account's connected component in the shared-session graph, with its size and subscriber count."""
    plan = RunPlan.open(spark, data_dir, run_date)
    hits = plan.inputs.activity.where("customer_id != ''").withColumnRenamed(
        "customer_id", "userid"
    )
    sessions = materialize(hits.select("session_id", "userid").distinct(), "sessions")
    components = connected_components(build_session_edges(sessions)).withColumnRenamed(
        "node", "userid"
    )
    accounts = materialize(
        sessions.select("userid")
        .distinct()
        .join(components, "userid", "left")
        .join(
            plan.subscribers(ONE_WEEK).selectExpr("userid", "1L AS subscribes"),
            "userid",
            "left",
        ),
        "accounts",
    )
    groups = materialize(
        accounts.where("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("userid").alias("first_account"),
            F.count("*").alias("members"),
            F.count("subscribes").alias("subscribers"),
        ),
        "account_groups",
    )
    return lookup_join(
        accounts, groups, ["component"], "left", spread_by=["userid"]
    ).selectExpr(
        "userid",
        "coalesce(first_account, userid) AS group_id",
        "coalesce(members, 1) AS group_size",
        "coalesce(subscribers, subscribes, 0) AS group_subscribers",
    )
