"""Forecast each reader's active days in the coming week."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import (
    DEFAULT_RUN_DATE,
    LATEST_WEEK_OFFSET,
    OUTCOME_DAYS,
    TWELVE_WEEKS,
)
from readerpulse.functions.calendar import is_in_day_range
from readerpulse.models.linear import LinearModel, fit_linear
from readerpulse.operators.audience import listed_hits
from readerpulse.plans.run_plan import OverallRunPlan
from readerpulse.storage.scratch import materialize

# Number of most recent weeks used as training targets, each predicted from the preceding weeks.
TRAINING_WEEKS = 4
LAG_WEEKS = TWELVE_WEEKS.weeks - TRAINING_WEEKS

_LAGS = [f"days_{lag}_weeks_before" for lag in range(1, LAG_WEEKS + 1)]


def weekly_histories(weekly_usage: DataFrame) -> DataFrame:
    """Return each reader's weekly active ``days`` as a twelve-week array, most recent first."""
    offsets = range(LATEST_WEEK_OFFSET, TWELVE_WEEKS.oldest_offset + 1, 7)
    days_sql = ", ".join(
        f"sum(if(roll_cont_weeks = {offset}, active_days, 0))" for offset in offsets
    )
    recent_usage = weekly_usage.where(
        F.col("roll_cont_weeks").between(offsets[0], offsets[-1])
    )
    return recent_usage.groupBy("userid").agg(F.expr(f"array({days_sql}) AS days"))


def train_forecast(histories: DataFrame) -> LinearModel:
    """Fit one autoregressive model for all readers. Fall back to last week's value if targets are empty or constant."""
    targets = histories.selectExpr(
        "days", f"posexplode(slice(days, 1, {TRAINING_WEEKS})) AS (week, target)"
    )
    # Exclude readers first seen in the target week, since no forecast could have been made for them.
    examples = _with_lags(targets, "week").where(f"greatest({', '.join(_LAGS)}) > 0")
    if not examples.selectExpr("min(target) < max(target)").first()[0]:
        return LinearModel(0.0, {_LAGS[0]: 1.0})
    return fit_linear(
        LinearRegression(solver="normal", regParam=0.01), examples, _LAGS, "target"
    )


def usage_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each reader's predicted and actual active days for the outcome week, along with last week's value."""
    plan = OverallRunPlan.open(spark, data_dir, run_date)
    histories = materialize(weekly_histories(plan.usage_master), "weekly_histories")
    prediction = F.least(
        F.greatest(train_forecast(histories).value(), F.lit(0.0)), F.lit(7.0)
    )
    actuals = (
        listed_hits(plan.inputs.activity, plan.inputs.product_rules)
        .where(is_in_day_range("activity_date", OUTCOME_DAYS, run_date))
        .groupBy("userid")
        .agg(F.count_distinct("activity_date").alias("actual_days"))
    )
    return (
        _with_lags(histories, "-1")
        .select(
            "userid",
            prediction.alias("predicted_days"),
            F.col(_LAGS[0]).alias("last_week_days"),
        )
        .join(actuals, "userid", "left")
        .fillna(0, "actual_days")
    )


def _with_lags(histories: DataFrame, week_index: str) -> DataFrame:
    """Add lagged active-day columns relative to position ``week_index`` (a SQL expression) in each history."""
    return histories.selectExpr(
        "*",
        *(f"days[{week_index} + {lag}] AS {name}" for lag, name in enumerate(_LAGS, 1)),
    )
