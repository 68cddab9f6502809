"""Churn models: per-subscriber scores, score explanations, and the effect of each usage metric."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.config import DEFAULT_RUN_DATE, FOUR_WEEKS, ONE_WEEK, WEEK
from readerpulse.models.linear import LinearModel, fit_linear
from readerpulse.operators.outcomes import outcome_status, aggregate_contracts_by_run
from readerpulse.operators.periods import filter_to_window
from readerpulse.operators.ranking import with_global_row_number
from readerpulse.plans.run_plan import OverallRunPlan, RunPlan
from readerpulse.storage.scratch import materialize

TRAINING_RUNS = 4
REASONS_PER_SUBSCRIBER = 3

# A subscriber is at risk if their churn odds are at least this multiple of a typical subscriber's.
AT_RISK_ODDS_FACTOR = 2

# Candidate L2 penalties. They shrink the weights when there are few churners and weaken as the row count grows.
_PENALTIES = (100.0, 10.0)

_IS_RECENT = f"roll_cont_weeks <= {FOUR_WEEKS.oldest_offset}"
_RECENT_DAYS = f"sum(if({_IS_RECENT}, active_days, 0))"
_EARLIER_DAYS = f"sum(if({_IS_RECENT}, 0, active_days))"

# Features from a subscriber's weekly usage. All are 0 for subscribers with no usage.
_USAGE_FEATURES = {
    "days_last_week": f"sum(if(roll_cont_weeks <= {ONE_WEEK.oldest_offset}, active_days, 0))",
    "days_last_4_weeks": _RECENT_DAYS,
    # Relative to the previous eight weeks. Smoothing the denominator keeps infrequent readers from appearing lapsed.
    "share_of_days_lost": f"greatest({_EARLIER_DAYS} - 2 * {_RECENT_DAYS}, 0) / ({_EARLIER_DAYS} + 2)",
    "views_last_4_weeks": f"sum(if({_IS_RECENT}, views, 0))",
    "minutes_last_4_weeks": f"sum(if({_IS_RECENT}, dwell_mins, 0))",
}

# Features from contracts active in the last usage week. Whether a contract has already stopped is deliberately
# excluded: that is observed churn, not a risk that the retention team could still act on.
_CONTRACT_FEATURES = {
    "print_only": "int(bool_and(print_or_digi_flag = 'Print'))",
    "first_90_days": "int(max(datediff(period_current, start_date)) BETWEEN 0 AND 89)",
    "first_year": "int(max(datediff(period_current, start_date)) BETWEEN 0 AND 364)",
}

SCORE_FEATURES = (*_USAGE_FEATURES, *_CONTRACT_FEATURES)
_CANDIDATES = [
    (features, penalty)
    for features in (tuple(_USAGE_FEATURES), SCORE_FEATURES)
    for penalty in _PENALTIES
]
_LABEL_COUNTS = ("count(*)", "count_if(outcome_churn = 1)")

EFFECT_FEATURES = (
    "active_days",
    "views",
    "views_from_search",
    "dwell_mins",
    "comments",
    "shares",
    "favourite_adds",
    "video_starts",
)


@dataclass(frozen=True)
class ChurnModel:
    """A linear model of churn log-odds. ``typical`` holds the feature means of the training data."""

    log_odds: LinearModel
    typical: dict[str, float]

    @property
    def typical_log_odds(self) -> float:
        weights = self.log_odds.weights
        return self.log_odds.intercept + sum(
            weight * self.typical[name] for name, weight in weights.items()
        )


def churn_examples(plan: OverallRunPlan) -> DataFrame:
    """Build a labelled example per subscriber in each run's one-week window, with features as ``log(1 + value)``.

    Features only use hits and snapshots from before the outcome week.
    """
    key_cols = ["userid", "period_current"]
    contracts = materialize(
        aggregate_contracts_by_run(
            plan.inputs.snapshots, plan.run_dates, ONE_WEEK.days
        ),
        "contracts",
    )
    active_contracts = contracts.where("days_back IS NOT NULL")

    def aggregate_features(df: DataFrame, definitions: dict[str, str]) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in definitions.items())
        )

    return (
        filter_to_window(outcome_status(contracts), ONE_WEEK)
        .select(*key_cols, "outcome_churn")
        .join(aggregate_features(active_contracts, _CONTRACT_FEATURES), key_cols)
        .join(aggregate_features(plan.usage_master, _USAGE_FEATURES), key_cols, "left")
        .selectExpr(*key_cols, "outcome_churn", *map(_log1p_sql, SCORE_FEATURES))
    )


def train_churn_model(examples: DataFrame) -> ChurnModel:
    """Fit a logistic regression, falling back to a constant smoothed base rate unless both classes are present.

    The feature set and penalty are selected by fitting on the earlier runs and validating on the latest training run.
    """
    mean_exprs = (f"coalesce(avg({name}), 0)" for name in SCORE_FEATURES)
    latest_run, num_rows, num_churners, *means = examples.selectExpr(
        "max(period_current)", *_LABEL_COUNTS, *mean_exprs
    ).first()
    if 0 < num_churners < num_rows:
        log_odds = _fit_constrained_model(
            examples, num_rows, *_select_hyperparameters(examples, latest_run)
        )
    else:
        log_odds = LinearModel(
            math.log((num_churners + 0.5) / (num_rows - num_churners + 0.5)),
            dict.fromkeys(SCORE_FEATURES, 0.0),
        )
    return ChurnModel(log_odds, dict(zip(SCORE_FEATURES, means)))


def explain_scores(subscribers: DataFrame, model: ChurnModel) -> DataFrame:
    """Return the features that most increase each at-risk subscriber's odds relative to a typical subscriber.

    The model is linear, so the product of ``odds_factor`` over all features is exactly that odds ratio. ``kind``
    distinguishes behavioural features, which a campaign may influence, from contract attributes.
    """
    effects = ", ".join(
        f"struct({weight!r}D * ({name} - {model.typical[name]!r}D) AS effect, '{name}' AS name,"
        f" '{'behaviour' if name in _USAGE_FEATURES else 'contract'}' AS kind,"
        f" round(expm1({name}), 6) AS value, {math.expm1(model.typical[name])!r}D AS typical_value)"
        for name, weight in model.log_odds.weights.items()
    )
    top_effects = (
        f"slice(sort_array(array({effects}), false), 1, {REASONS_PER_SUBSCRIBER})"
    )
    return (
        subscribers.where(
            model.log_odds.value()
            >= model.typical_log_odds + math.log(AT_RISK_ODDS_FACTOR)
        )
        .withColumn("churn_probability", model.log_odds.probability())
        .selectExpr(
            "userid",
            "churn_probability",
            f"posexplode({top_effects}) AS (position, reason)",
        )
        .where("reason.effect > 0")
        .selectExpr(
            "userid",
            "churn_probability",
            "bigint(position + 1) AS place",
            "reason.name AS reason",
            "reason.kind",
            "reason.value",
            "reason.typical_value",
            "exp(reason.effect) AS odds_factor",
        )
    )


def gains_table(scores: DataFrame) -> DataFrame:
    """Compute predicted and actual churn per score decile, where decile 1 has the highest scores."""
    ranked = with_global_row_number(
        scores, [F.desc("churn_probability"), F.asc("userid")], "rank"
    )
    decile = F.floor(10 * (F.col("rank") - 1) / scores.agg(F.count("*")).scalar()) + 1
    cumulative_churners = F.sum("churners").over(Window.orderBy("decile"))
    return (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count("*").alias("subscribers"),
            F.sum("outcome_churn").alias("churners"),
            F.avg("churn_probability").alias("predicted_rate"),
            F.avg("outcome_churn").alias("churn_rate"),
        )
        .withColumn(
            "churners_reached",
            F.try_divide(cumulative_churners, F.expr("sum(churners) OVER ()")),
        )
    )


def churn_scores(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict each current subscriber's churn probability with a model trained on the previous four runs."""
    subscribers, model = _prepare_subscribers_and_model(spark, data_dir, run_date)
    return subscribers.select(
        "userid",
        model.log_odds.probability().alias("churn_probability"),
        "outcome_churn",
    )


def churn_score_reasons(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return up to three reasons for each at-risk subscriber's score, with typical values for comparison."""
    return explain_scores(*_prepare_subscribers_and_model(spark, data_dir, run_date))


def churn_score_deciles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Evaluate the scores by decile: churn rate and cumulative share of churners captured."""
    return gains_table(churn_scores(spark, data_dir, run_date))


def churn_drivers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the churn odds ratio of each four-week usage metric, controlling for the others.

    The ratios come from a logistic regression on ``log(1 + value)`` with a unit L2 penalty. They are
    null unless both churned and retained subscribers are present.
    """
    plan = RunPlan.open(spark, data_dir, run_date)
    observations = materialize(
        plan.subscribers(FOUR_WEEKS)
        .join(plan.overall_usage(FOUR_WEEKS), "userid", "left")
        .selectExpr("outcome_churn", *map(_log1p_sql, EFFECT_FEATURES)),
        "observations",
    )
    counts = observations.selectExpr(
        "count(*) AS subscribers", "count_if(outcome_churn = 1) AS churners"
    )
    num_rows, num_churners = counts.first()
    odds_ratios = dict.fromkeys([*EFFECT_FEATURES, "intercept"], "double(NULL)")
    if 0 < num_churners < num_rows:
        # Spark averages the loss over the rows, so the penalty is scaled down to match.
        estimator = LogisticRegression(
            regParam=1 / num_rows, standardization=False, tol=1e-10, maxIter=500
        )
        model = fit_linear(estimator, observations, EFFECT_FEATURES, "outcome_churn")
        weights = {**model.weights, "intercept": model.intercept}
        odds_ratios = {name: f"exp({weight!r}D)" for name, weight in weights.items()}
    entries = ", ".join(f"'{name}', {ratio}" for name, ratio in odds_ratios.items())
    return counts.selectExpr(
        f"explode(map({entries})) AS (feature, odds_ratio)", "subscribers", "churners"
    )


def _prepare_subscribers_and_model(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, ChurnModel]:
    run_dates = [run_date - weeks * WEEK for weeks in range(TRAINING_RUNS + 1)]
    examples = materialize(
        churn_examples(OverallRunPlan.open(spark, data_dir, *run_dates)),
        "churn_examples",
    )
    is_current = F.col("period_current") == run_date
    return examples.where(is_current), train_churn_model(examples.where(~is_current))


def _select_hyperparameters(
    examples: DataFrame, validation_date: date
) -> tuple[Sequence[str], float]:
    train_set = examples.where(F.col("period_current") < validation_date)
    num_rows, num_churners = train_set.selectExpr(*_LABEL_COUNTS).first()
    if not 0 < num_churners < num_rows:
        return _CANDIDATES[0]
    loss_sign = 1 - 2 * F.col("outcome_churn")
    loss_exprs = [
        F.sum(
            F.log1p(
                F.exp(
                    loss_sign
                    * _fit_constrained_model(train_set, num_rows, *params).value()
                )
            )
        )
        for params in _CANDIDATES
    ]
    losses = (
        examples.where(F.col("period_current") == validation_date)
        .agg(F.array(*loss_exprs))
        .first()[0]
    )
    return _CANDIDATES[losses.index(min(losses))]


def _fit_constrained_model(
    examples: DataFrame, num_rows: int, features: Sequence[str], penalty: float
) -> LinearModel:
    """Fit with non-positive engagement weights, since these correlated features could otherwise offset each other."""
    engagement_mask = [
        name in _USAGE_FEATURES and name != "share_of_days_lost" for name in features
    ]
    upper_bounds = Matrices.dense(
        1,
        len(features),
        [0.0 if is_engagement else math.inf for is_engagement in engagement_mask],
    )
    estimator = LogisticRegression(
        regParam=penalty / num_rows, tol=1e-5, upperBoundsOnCoefficients=upper_bounds
    )
    return fit_linear(estimator, examples, features, "outcome_churn")


def _log1p_sql(name: str) -> str:
    return f"log1p(greatest({name}, 0)) AS {name}"
