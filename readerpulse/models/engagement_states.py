"""One-year churn projection using a Markov chain over pack type and weekly active days."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, LATEST_WEEK_OFFSET, USAGE_DAYS
from readerpulse.functions.calendar import sunday_of
from readerpulse.operators.outcomes import pack_weeks, subscriber_weeks
from readerpulse.operators.usage import USER_WEEK_KEYS, count_active_days
from readerpulse.plans.run_plan import RunPlan

HORIZON_WEEKS = 52

_PROJECTION_SCHEMA = pa.schema(
    {
        "mpc_type": pa.string(),
        "active_days": pa.int64(),
        "horizon_weeks": pa.int64(),
        "moves": pa.int64(),
        "churn_probability": pa.float64(),
        "expected_weeks": pa.float64(),
    }
)


def count_weekly_transitions(
    subscribers: DataFrame, weekly_usage: DataFrame, last_week: date
) -> DataFrame:
    """Count transitions (``moves``) from each ``state`` to each ``next_state``. A null ``next_state`` means churn.

    The last week has no successor, so its states are included but contribute no transitions.
    """
    user_window = Window.partitionBy("userid").orderBy("period_active")
    is_retained = (
        F.datediff(F.lead("period_active").over(user_window), "period_active") == 7
    )
    return (
        subscribers.join(weekly_usage, USER_WEEK_KEYS, "left")
        .withColumn(
            "state", F.expr("struct(mpc_type, coalesce(active_days, 0) AS active_days)")
        )
        .withColumn(
            "next_state", F.when(is_retained, F.lead("state").over(user_window))
        )
        .groupBy("state", "next_state")
        .agg(F.count_if(F.col("period_active") < last_week).alias("moves"))
    )


def project_churn(transitions: DataFrame) -> DataFrame:
    """Compute cumulative churn probability and expected paid weeks for each state and horizon.

    Three pack types and eight active-day counts give at most 24 states, so the chain is solved on the driver.
    """
    observed = transitions.collect()
    state_index = {
        state: index
        for index, state in enumerate(sorted({row.state for row in observed}))
    }
    churn_index = len(state_index)
    counts = np.zeros((churn_index + 1, churn_index + 1), dtype=np.int64)
    for row in observed:
        counts[state_index[row.state], state_index.get(row.next_state, churn_index)] = (
            row.moves
        )
    totals = counts.sum(axis=1)
    # States with no observed outgoing transitions, including churn, are absorbing.
    transition_matrix = (counts + np.diag(totals == 0)) / np.maximum(totals, 1)[:, None]

    rows, churn_probs, paid_weeks = (
        [],
        np.eye(churn_index + 1)[churn_index],
        np.zeros(churn_index + 1),
    )
    for horizon in range(1, HORIZON_WEEKS + 1):
        churn_probs = transition_matrix @ churn_probs
        paid_weeks = paid_weeks + (1 - churn_probs)
        rows += [
            (*state, horizon, totals[i], churn_probs[i], paid_weeks[i])
            for state, i in state_index.items()
        ]
    records = [dict(zip(_PROJECTION_SCHEMA.names, row)) for row in rows]
    return transitions.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _PROJECTION_SCHEMA)
    )


def churn_risk_by_state(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Project churn and expected paid weeks up to a year ahead, by pack type and current weekly active days."""
    plan = RunPlan.open(spark, data_dir, run_date)
    last_week = sunday_of(run_date) - timedelta(days=LATEST_WEEK_OFFSET)
    snapshots = plan.inputs.snapshots.where(
        F.col("dt").between(USAGE_DAYS.first_day(run_date), last_week)
    )
    subscribers = subscriber_weeks(pack_weeks(snapshots))
    return project_churn(
        count_weekly_transitions(
            subscribers, count_active_days(plan.audience), last_week
        )
    )
