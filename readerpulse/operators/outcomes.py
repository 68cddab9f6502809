"""Subscription outcomes: active paid contracts per period, and churn in the following week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.config import (
    ALL,
    OUTCOME_DAYS,
    TENURE_DAYS,
    USAGE_DAYS,
    WINDOWS,
    DayRange,
)
from readerpulse.functions.accounts import is_active, is_paid_contract, start_date
from readerpulse.functions.calendar import week_ending
from readerpulse.operators.periods import expand_to_runs

DAYS_PER_MONTH = 30.5
DAYS_PER_YEAR = 365.25

# The day range in which a subscriber must have been active to be included in each window.
OUTCOME_WINDOWS = {**{window.label: window.days for window in WINDOWS}, ALL: USAGE_DAYS}


def filter_eligible_snapshots(snapshots: DataFrame) -> DataFrame:
    """Filter to paid contracts, active or not, and parse their start dates where possible."""
    return snapshots.where(is_paid_contract()).select(
        F.col("cpn").alias("userid"),
        "dt",
        "mpc",
        "print_or_digi_flag",
        is_active().alias("is_active"),
        start_date().alias("start_date"),
    )


def filter_active_snapshots(snapshots: DataFrame) -> DataFrame:
    """Filter to active paid contracts and rename ``cpn`` to ``userid``. The start date is left unparsed."""
    return snapshots.where(is_paid_contract() & is_active()).withColumnRenamed(
        "cpn", "userid"
    )


def pack_weeks(snapshots: DataFrame) -> DataFrame:
    """Return the distinct active packs per subscriber and week."""
    week = week_ending("dt").alias("period_active")
    pack_type = F.col("print_or_digi_flag").alias("mpc_type")
    return (
        filter_active_snapshots(snapshots)
        .select("userid", week, "mpc", pack_type)
        .distinct()
    )


def subscriber_weeks(packs: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_weeks` output to one row per subscriber and week, with the maximum pack and pack type.

    The result is partitioned by subscriber, so comparing a subscriber's weeks needs no further shuffle.
    """
    grouped = packs.repartition("userid").groupBy("userid", "period_active")
    return grouped.agg(F.max("mpc").alias("mpc"), F.max("mpc_type").alias("mpc_type"))


def aggregate_contracts_by_run(
    snapshots: DataFrame, run_dates: Sequence[date], days: DayRange = USAGE_DAYS
) -> DataFrame:
    """Aggregate the snapshots in each run's usage ``days`` and outcome week to one row per active contract.

    ``days_back`` is the number of days since the contract was last active within ``days``, or null if it never was.
    All windows end on the same day, so this value alone determines which windows include the contract. Start
    dates are parsed after aggregation, once per contract rather than once per day.
    """
    scan_range = DayRange(days.oldest, OUTCOME_DAYS.newest)
    contract_keys = ["userid", "mpc", "print_or_digi_flag", "contract_start_date"]
    active_snapshots = filter_active_snapshots(snapshots)
    if len(set(run_dates)) > 1:
        # Group each contract's dates first, so that the fan-out to runs happens after the shuffle.
        in_range = F.col("dt").between(
            scan_range.first_day(min(run_dates)), scan_range.last_day(max(run_dates))
        )
        contract_dates = (
            active_snapshots.where(in_range)
            .groupBy(*contract_keys)
            .agg(F.collect_set("dt").alias("days"))
        )
        active_snapshots = contract_dates.select(
            *contract_keys, F.explode("days").alias("dt")
        )
    return (
        expand_to_runs(active_snapshots, "dt", scan_range, run_dates)
        .withColumn("age", F.datediff("period_current", "dt"))
        .groupBy(*contract_keys, "period_current")
        .agg(
            F.expr(f"min(if(age >= {days.newest}, age, NULL)) AS days_back"),
            F.expr(f"bool_or(age <= {OUTCOME_DAYS.oldest}) AS in_outcome_week"),
            F.expr(
                f"bool_or(age BETWEEN {TENURE_DAYS.newest} AND {TENURE_DAYS.oldest}) AS gives_tenure"
            ),
        )
        .withColumn("start_date", start_date())
        .drop("contract_start_date")
    )


def outcome_status(contracts: DataFrame, with_window_tenure: bool = False) -> DataFrame:
    """Derive pack, tenure and churn label per subscriber and window from :func:`aggregate_contracts_by_run` output.

    Tenure is measured in the outcome week, so it is null for every churner and must not be used to predict churn.
    ``with_window_tenure`` adds ``window_tenure_days``, which is measured within the window to avoid target leakage.
    """
    pack_structs_sql = ", ".join(
        f"struct('{label}' AS product_usage_duration,"
        f" max(if(days_back <= {days.oldest}, mpc, NULL)) AS mpc_current,"
        f" max(if(days_back <= {days.oldest}, print_or_digi_flag, NULL)) AS mpc_type_current,"
        f" min(if(days_back <= {days.oldest}, start_date, NULL)) AS earliest_start)"
        for label, days in OUTCOME_WINDOWS.items()
    )
    subscribers = contracts.groupBy("userid", "period_current").agg(
        F.expr(f"array({pack_structs_sql}) AS packs"),
        F.expr("bigint(bool_or(in_outcome_week)) AS active_next"),
        F.expr("max(if(gives_tenure, start_date, NULL)) AS contract_start_date"),
        F.expr(
            "bigint(max(if(gives_tenure, datediff(period_current, start_date), NULL))) AS tenure_days"
        ),
    )
    return (
        subscribers.selectExpr("*", "inline(packs)")
        .where("mpc_current IS NOT NULL")
        .selectExpr(
            "userid",
            "period_current",
            "product_usage_duration",
            "contract_start_date",
            "tenure_days",
            f"round(double(tenure_days) / {DAYS_PER_MONTH}) AS tenure_months",
            f"round(double(tenure_days) / {DAYS_PER_YEAR}, 1) AS tenure_years",
            "mpc_current",
            "mpc_type_current",
            "1L AS active_current",
            "active_next",
            "1 - active_next AS outcome_churn",
            *(
                ["datediff(period_current, earliest_start) AS window_tenure_days"]
                if with_window_tenure
                else []
            ),
        )
    )


def filter_recent_outcomes(outcomes: DataFrame) -> DataFrame:
    """Filter outcomes to the windows for which usage is reported."""
    return outcomes.where(F.col("product_usage_duration") != ALL)
