"""Tests that validate the models against brute-force implementations or held-out data."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from readerpulse.models.churn import (
    churn_drivers,
    churn_score_deciles,
    churn_score_reasons,
    churn_scores,
)
from readerpulse.models.forecast import usage_forecast
from readerpulse.models.households import linked_accounts
from readerpulse.models.recommendations import section_recommendations
from readerpulse.models.section_inference import section_inference
from readerpulse.models.segments import reader_segments
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.sql_spec import load_statement
from tests.compare import assert_same_rows, run_sql, sql_rows, to_sorted_tuples
from tests.tables import (
    article,
    generate_edge_case_tables,
    day,
    hit,
    snapshot,
    write_inputs,
)


def usage_of_subscribers(data_dir, subscriber_weeks):
    sql = f"""
        SELECT o.userid, outcome_churn, u.* EXCLUDE (userid)
        FROM ({load_statement("outcome_status")}) o
        LEFT JOIN ({load_statement("window_usage")}) u
            ON o.userid = u.userid AND product = 'All' AND u.product_usage_duration = 'Recent 4 week usage'
        WHERE o.product_usage_duration = 'Recent {subscriber_weeks} week usage'"""
    return run_sql(sql, data_dir).to_pandas().set_index("userid").sort_index()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def past_only_dir(tmp_path_factory):
    """Write the edge-case tables, keeping only activity and snapshots from before the outcome week."""
    tables = generate_edge_case_tables(seed=1)
    tables["activity"] = [
        row for row in tables["activity"] if row["activity_date"] <= day(8)
    ]
    tables["account_snapshots"] = [
        row for row in tables["account_snapshots"] if row["dt"] <= day(8)
    ]
    return write_inputs(tmp_path_factory.mktemp("past"), **tables)


@pytest.fixture
def tenfold_dir(sample_dir, tmp_path):
    """Write the small sample with each customer replicated ten times to expose overfitting."""
    for table in SCHEMAS:
        id_column = {"activity": "customer_id", "account_snapshots": "cpn"}.get(table)
        replicate_sql = (
            f", range(10) SELECT t.* REPLACE ({id_column} || range AS {id_column})"
            if id_column
            else ""
        )
        duckdb.sql(
            f"FROM '{sample_dir}/{table}.parquet' t {replicate_sql}"
        ).write_parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["large_sample_dir", "tenfold_dir"])
def test_churn_scores_have_higher_auc_than_active_days_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = churn_scores(spark, data_dir).toPandas().set_index("userid").sort_index()
    ground_truth = usage_of_subscribers(data_dir, subscriber_weeks=1)
    assert scores.outcome_churn.equals(ground_truth.outcome_churn)
    assert scores.churn_probability.between(0, 1).all()
    baseline_auc = area_under_curve(
        -ground_truth.active_days.fillna(0), ground_truth.outcome_churn
    )
    assert (
        area_under_curve(scores.churn_probability, ground_truth.outcome_churn)
        > baseline_auc
    )
    assert 0.5 < scores.churn_probability.mean() / ground_truth.outcome_churn.mean() < 2
    training_sql = " UNION ALL ".join(
        f"({load_statement('outcome_status', day(7 * weeks))})" for weeks in range(1, 5)
    )
    one_week_filter = "product_usage_duration = 'Recent 1 week usage'"
    [(training_churn_rate,)] = sql_rows(
        f"SELECT avg(outcome_churn) FROM ({training_sql}) WHERE {one_week_filter}",
        data_dir,
    )
    assert 0.5 < scores.churn_probability.mean() / training_churn_rate < 2


@pytest.mark.parametrize(
    ("job", "column"),
    [(churn_scores, "churn_probability"), (usage_forecast, "predicted_days")],
)
def test_predictions_have_no_leakage_from_outcome_week(
    spark, awkward_dir, past_only_dir, job, column
):
    with_future, without_future = (
        dict(to_sorted_tuples(job(spark, data_dir), "userid", column))
        for data_dir in (awkward_dir, past_only_dir)
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_adding_at_risk_readers_raises_mean_score_without_changing_existing_scores(
    spark, tmp_path
):
    def make_subscriber(user, active_days, subscribed_days):
        return [hit(user, days_back) for days_back in active_days], [
            snapshot(user, days_back) for days_back in subscribed_days
        ]

    def compute_scores(name, subscribers):
        hits, snapshots = (sum(row_lists, []) for row_lists in zip(*subscribers))
        data_dir = write_inputs(
            tmp_path / name, activity=hits, account_snapshots=snapshots
        )
        return pd.Series(
            dict(
                to_sorted_tuples(
                    churn_scores(spark, data_dir), "userid", "churn_probability"
                )
            )
        )

    base_cohort = [
        make_subscriber(f"steady{n}", range(8, 120, 2), range(3, 45, 7))
        for n in range(30)
    ]
    base_cohort += [
        make_subscriber(f"faded{n}", range(50, 120, 2), [17]) for n in range(15)
    ]
    at_risk_cohort = [
        make_subscriber(f"fading{n}", range(43, 120, 2), [10]) for n in range(100)
    ]
    base_scores = compute_scores("calm", base_cohort)
    combined_scores = compute_scores("stormy", base_cohort + at_risk_cohort)
    assert combined_scores[base_scores.index].to_numpy() == pytest.approx(
        base_scores.to_numpy(), abs=1e-6
    )
    assert combined_scores.mean() > 2 * 15 / 135 > base_scores.mean()


def test_deciles_match_pandas_reference(spark, awkward_dir):
    scores = churn_scores(spark, awkward_dir).toPandas()
    ranked = scores.sort_values(
        ["churn_probability", "userid"], ascending=[False, True]
    )
    deciles = ranked.groupby(np.arange(len(ranked)) * 10 // len(ranked) + 1)
    churners = deciles.outcome_churn.sum()
    aggregates = [
        deciles.size(),
        churners,
        deciles.churn_probability.mean(),
        deciles.outcome_churn.mean(),
    ]
    expected = pd.concat(
        [*aggregates, churners.cumsum() / churners.sum()], axis=1
    ).reset_index()
    assert np.array(
        to_sorted_tuples(churn_score_deciles(spark, awkward_dir))
    ) == pytest.approx(expected.to_numpy())


def test_churn_reasons_increase_odds_and_are_ranked_by_odds_factor(
    spark, large_sample_dir
):
    reasons = (
        churn_score_reasons(spark, large_sample_dir).toPandas().sort_values("place")
    )
    assert (reasons.odds_factor > 1).all()
    for _, user_reasons in reasons.groupby("userid"):
        assert list(user_reasons.place) == [1, 2, 3][: len(user_reasons)]
        assert (
            user_reasons.odds_factor.is_monotonic_decreasing
            and user_reasons.reason.is_unique
        )
    behaviour = reasons[reasons.kind == "behaviour"]
    assert (
        (behaviour.value < behaviour.typical_value)
        == (behaviour.reason != "share_of_days_lost")
    ).all()
    assert set(reasons[reasons.kind == "contract"].reason) <= {
        "print_only",
        "first_90_days",
        "first_year",
    }
    labels = usage_of_subscribers(large_sample_dir, subscriber_weeks=1).outcome_churn
    assert labels[reasons.userid.unique()].mean() > 2 * labels.mean()


def test_model_without_contract_features_returns_only_behaviour_reasons(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        "readerpulse.models.churn._CANDIDATES",
        [(["days_last_week", "share_of_days_lost"], 1.0)],
    )
    assert set(to_sorted_tuples(churn_score_reasons(spark, sample_dir), "kind")) == {
        ("behaviour",)
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir"])
def test_odds_ratios_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = churn_drivers(spark, data_dir).toPandas().set_index("feature")
    usage = usage_of_subscribers(data_dir, subscriber_weeks=4)
    design_matrix = np.log1p(
        usage[actual.index.drop("intercept")].fillna(0).clip(lower=0)
    ).assign(intercept=1.0)
    x = design_matrix.to_numpy()
    y = usage.outcome_churn.to_numpy()
    penalty = np.diag([1.0] * 8 + [0.0])
    weights = np.zeros(9)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    assert actual.odds_ratio[design_matrix.columns].to_numpy() == pytest.approx(
        np.exp(weights), rel=1e-3
    )
    assert set(zip(actual.subscribers, actual.churners)) == {(len(y), y.sum())}


def test_models_handle_single_subscriber(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        activity=[
            hit("u", 9, content_id=str(i), product="Crosswords") for i in range(10)
        ],
        account_snapshots=[snapshot("u", days_back) for days_back in range(50)],
    )
    assert set(
        to_sorted_tuples(churn_drivers(spark, data_dir), "odds_ratio", "subscribers")
    ) == {(None, 1)}
    assert to_sorted_tuples(churn_scores(spark, data_dir)) == [
        ("u", pytest.approx(0.1), 0)
    ]
    assert to_sorted_tuples(usage_forecast(spark, data_dir)) == [("u", 1.0, 1, 0)]
    assert to_sorted_tuples(reader_segments(spark, data_dir)) == [
        ("u", 10, "Puzzles", 0, 0.0)
    ]
    assert to_sorted_tuples(section_recommendations(spark, data_dir)) == []


@pytest.mark.parametrize(
    "job",
    [churn_score_reasons, usage_forecast, reader_segments, section_recommendations],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_forecast_outperforms_naive_last_week_baseline(spark, sample_dir):
    forecast_df = usage_forecast(spark, sample_dir)
    sql = f"""
        SELECT userid,
            count(DISTINCT activity_date) FILTER (age BETWEEN 8 AND 14) AS last_week_days,
            count(DISTINCT activity_date) FILTER (age BETWEEN 1 AND 7) AS actual_days
        FROM (SELECT *, DATE '{day(0)}' - activity_date AS age FROM ({load_statement("listed_hits")}))
        GROUP BY userid HAVING bool_or(age BETWEEN 8 AND 91)"""
    assert_same_rows(forecast_df.drop("predicted_days"), run_sql(sql, sample_dir))
    predictions = forecast_df.toPandas()
    mse = (
        predictions[["predicted_days", "last_week_days"]]
        .sub(predictions.actual_days, axis=0)
        .pow(2)
        .mean()
    )
    assert predictions.predicted_days.between(0, 7).all()
    assert mse.predicted_days < 0.9 * mse.last_week_days


def test_segment_inertia_does_not_exceed_top_section_baseline(spark, large_sample_dir):
    segments_df = reader_segments(spark, large_sample_dir)
    members_sql = f"SELECT userid, articles, top_section FROM ({load_statement('section_affinity')}) WHERE articles >= 10"
    assert_same_rows(
        segments_df.drop("segment", "distance"), run_sql(members_sql, large_sample_dir)
    )

    actual = segments_df.toPandas().set_index("userid")
    counts = run_sql(load_statement("section_counts"), large_sample_dir).to_pandas()
    weights = counts.pivot_table(
        "art_cnt", "userid", "final_section", "sum", fill_value=0
    ).drop(columns="Other")
    profiles = weights.loc[actual.index].div(actual.articles, axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() > 0.98

    baseline_clusters = actual.top_section.where(
        actual.top_section.isin(actual.top_section.value_counts().index[:5]), ""
    )
    baseline_inertia = (
        (profiles - profiles.groupby(baseline_clusters).transform("mean"))
        .pow(2)
        .sum()
        .sum()
    )
    assert actual.distance.pow(2).sum() <= baseline_inertia


def test_recommendations_are_unread_sections_with_hit_rate_comparable_to_popularity_baseline(
    spark, large_sample_dir
):
    sections_by_user = defaultdict(set)
    history_sql = f"""
        SELECT userid, final_section FROM ({load_statement("section_counts")})
        WHERE roll_cont_weeks <= 35 AND art_cnt > 0 AND final_section <> 'Other'"""
    for user, section in sql_rows(history_sql, large_sample_dir):
        sections_by_user[user].add(section)
    holdout_sql = f"""
        SELECT userid, coalesce(forced_section, section)
        FROM ({load_statement("listed_hits")}) LEFT JOIN ({load_statement("content_sections")}) ON content_id = content_key
        WHERE activity_date >= DATE '{day(7)}' AND content_id IS NOT NULL"""
    holdout_reads = set(sql_rows(holdout_sql, large_sample_dir))
    reader_counts = Counter(
        section for sections in sections_by_user.values() for section in sections
    )
    popular_sections = sorted(
        reader_counts, key=lambda section: (-reader_counts[section], section)
    )

    recs = (
        section_recommendations(spark, large_sample_dir).toPandas().sort_values("place")
    )
    recs_by_user = dict(list(recs.groupby("userid")))
    baseline_matches = 0
    for user, sections in sections_by_user.items():
        candidates = [
            section for section in popular_sections if section not in sections
        ]
        user_recs = recs_by_user.get(user, pd.DataFrame(columns=recs.columns))
        assert list(user_recs.place) == [1, 2, 3][: len(candidates)]
        assert user_recs.section.is_unique and set(user_recs.section) <= set(candidates)
        assert user_recs.score.is_monotonic_decreasing and all(
            map(math.isfinite, user_recs.score)
        )
        baseline_matches += sum(
            (user, section) in holdout_reads for section in candidates[:3]
        )
    assert (
        len(holdout_reads & set(zip(recs.userid, recs.section)))
        >= 0.95 * baseline_matches
    )


def test_accounts_link_transitively_through_non_blank_session_ids(spark, tmp_path):
    sessions = {"s1": "cb", "s2": "bd", "s3": "da", "": "ae", None: "ef"}
    hits = [
        hit(user, 200, session_id=key, product="?")
        for key, users in sessions.items()
        for user in users
    ]
    data_dir = write_inputs(
        tmp_path, activity=hits, account_snapshots=[snapshot(user, 9) for user in "bcf"]
    )
    household = [(user, "a", 4, 2) for user in "abcd"]
    assert to_sorted_tuples(linked_accounts(spark, data_dir)) == [
        *household,
        ("e", "e", 1, 0),
        ("f", "f", 1, 1),
    ]


def test_section_labels_propagate_one_hop_per_iteration(spark, tmp_path):
    sessions = [
        ["law", "a"],
        ["sport", "a"],
        ["sport", "a"],
        ["a", "b"],
        ["b", "c"],
        ["law", "sport", "tie"],
        ["z"],
    ]
    hits = [
        hit("u", 9, session_id=str(n), content_id=key)
        for n, keys in enumerate(sessions)
        for key in keys * 2
    ]
    catalogue = [
        article("law", "Law"),
        article("sport", "Sport"),
        article("a", "Unheard of"),
    ]
    assert to_sorted_tuples(
        section_inference(
            spark, write_inputs(tmp_path, activity=hits, content_catalogue=catalogue)
        )
    ) == [
        ("a", "Sport", 1, 2),
        ("b", "Sport", 2, 1),
        ("c", "Sport", 3, 1),
        ("tie", "Law", 1, 1),
        ("z", None, None, None),
    ]
