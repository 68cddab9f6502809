"""Test the business rules of the weekly tables with inputs small enough to verify by hand."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from readerpulse.config import ONE_WEEK, TWELVE_WEEKS, TWO_WEEKS
from readerpulse.operators.periods import filter_to_window
from readerpulse.plans import stages
from readerpulse.plans.run_plan import LegacyRunPlan, RunPlan
from readerpulse.reports.audits import broken_timers
from tests.compare import to_sorted_tuples
from tests.tables import RUN_DATE, article, day, hit, snapshot, write_inputs


@pytest.fixture
def plan_of(spark, tmp_path):
    def build_plan(plan_class=RunPlan, run_date=RUN_DATE, **tables):
        return plan_class.open(spark, write_inputs(tmp_path, **tables), run_date)

    return build_plan


def test_audience_keeps_signed_in_hits_on_listed_products_in_date_range(plan_of):
    valid_hits = [
        hit("oldest", 91),
        hit("newest", 8),
        hit("", 9),
        hit("accent", 9, product="CAFÉ SITE"),
    ]
    excluded_hits = [
        hit("a", 92),
        hit("b", 7),
        hit(None, 9),
        hit("c", 9, product=None),
        hit("d", 9, product="Site "),
    ]
    audience_df = plan_of(
        activity=[*valid_hits, valid_hits[1], *excluded_hits]
    ).audience
    actual = to_sorted_tuples(audience_df, "userid", "roll_cont_weeks")
    assert actual == [
        ("", 14),
        ("accent", 14),
        ("newest", 14),
        ("newest", 14),
        ("oldest", 91),
    ]


def test_overall_days_sessions_and_minutes_are_not_additive_across_products(plan_of):
    hits = [
        hit("u", 9, session_id="s", time_spent_secs=15.0, is_share=1),
        hit("u", 9, session_id="s", time_spent_secs=15.0, product="SITE"),
        hit("u", 12, session_id="", time_spent_secs=float("nan"), event_type="00"),
        hit("u", 12, time_spent_secs=-60.0, product="Kindle App"),
    ]
    columns = [
        "product",
        "recency",
        "active_days",
        "weekend",
        "sessions",
        "views",
        "shares",
        "dwell_mins",
    ]
    assert to_sorted_tuples(plan_of(activity=hits).usage_master, *columns) == [
        ("All", 9, 2, 1, 2, 3, 1, 1.0),
        ("Kindle App", 12, 1, 0, 0, 1, None, None),
        ("SITE", 9, 1, 1, 1, 1, None, 0.0),
        ("Site", 9, 2, 1, 2, 1, 1, 0.0),
    ]


def test_window_usage_aggregates_weekly_metrics(plan_of):
    hits = [
        hit("u", days_back, session_id="s", time_spent_secs=30.0)
        for days_back in (14, 15, 35, 91)
    ]
    overall_df = plan_of(activity=hits).window_usage.where("product = 'All'")
    assert to_sorted_tuples(
        overall_df, "sessions", "recency", "dwell_mins", "weekend_pct", "weekday_pct"
    ) == [
        (1, 14, 1.0, 0.0, 20.0),
        (2, 14, 2.0, 25.0, 10.0),
        (3, 14, 3.0, 13.0, 10.0),
        (4, 14, 4.0, 4.0, 5.0),
    ]


def test_midweek_run_excludes_latest_partial_week(plan_of):
    plan = plan_of(run_date=day(-3), activity=[hit("partial", 6), hit("whole", 8)])
    assert to_sorted_tuples(plan.audience, "userid", "roll_cont_weeks") == [
        ("partial", 7),
        ("whole", 14),
    ]
    assert set(to_sorted_tuples(plan.window_usage, "userid")) == {("whole",)}


def test_bin_thresholds_exclude_zeros_and_ties_are_binned_as_high(plan_of):
    hits = [hit(f"u{views}", 9) for views in (1, 2, 3, 4) for _ in range(views)]
    plan = plan_of(activity=[*hits, hit("u0", 9, event_type="7")])
    wide_df = filter_to_window(plan.metrics_wide, ONE_WEEK).where("product = 'All'")
    assert to_sorted_tuples(
        wide_df, "userid", "views_value", "views_cat", "act_days_cat", "shares_cat"
    ) == [
        ("u0", 0.0, "1 - Low", "3 - High", "1 - Low"),
        ("u1", 1.0, "1 - Low", "3 - High", "1 - Low"),
        ("u2", 2.0, "2 - Medium", "3 - High", "1 - Low"),
        ("u3", 3.0, "3 - High", "3 - High", "1 - Low"),
        ("u4", 4.0, "3 - High", "3 - High", "1 - Low"),
    ]
    thresholds_df = filter_to_window(plan.metric_thresholds, ONE_WEEK).where(
        "product = 'All' AND metric_name = 'Views'"
    )
    assert to_sorted_tuples(
        thresholds_df, "users", "metric_value_low_pct", "metric_value_high_pct"
    ) == [(4, 1.99, 2.98)]


def test_flags_churn_when_no_active_contract_in_following_week(plan_of):
    snapshots = [
        *(snapshot(user, 14) for user in ("left", "stayed", "last_day")),
        snapshot("left", 3, subscription_status_code="Cancelled"),
        snapshot("left", 0),
        snapshot("stayed", 8, mpc="TI1", print_or_digi_flag="Digi-Print"),
        snapshot("stayed", 7),
        snapshot("stayed", 2, contract_start_date="2024-01-01"),
        snapshot("last_day", 1),
        snapshot("earlier", 15),
        snapshot("trial", 10, print_or_digi_flag="Trial"),
        snapshot("undated", 10, contract_start_date=""),
    ]
    plan = plan_of(account_snapshots=snapshots)
    tenure_columns = [
        "contract_start_date",
        "tenure_days",
        "tenure_months",
        "tenure_years",
    ]
    columns = [
        "userid",
        "outcome_churn",
        "mpc_current",
        "mpc_type_current",
        *tenure_columns,
    ]
    assert to_sorted_tuples(plan.subscribers(ONE_WEEK), *columns) == [
        ("last_day", 0, "MP1", "Digital", None, None, None, None),
        ("left", 1, "MP1", "Digital", None, None, None, None),
        ("stayed", 0, "TI1", "Digital", date(2024, 1, 1), 365, 12.0, 1.0),
    ]
    assert ("earlier", 1) in to_sorted_tuples(
        plan.subscribers(TWO_WEEKS), "userid", "outcome_churn"
    )


def test_rollup_requires_usage_and_subscription_but_dashboard_keeps_idle_subscribers(
    plan_of,
):
    plan = plan_of(
        activity=[hit("both", 9), hit("reader", 9)],
        account_snapshots=[snapshot("both", 9), snapshot("idle", 9)],
    )
    rollup_df = filter_to_window(plan.engagement_rollup, ONE_WEEK)
    assert to_sorted_tuples(
        rollup_df,
        "userid",
        "product",
        "period_current",
        "c_contract_start_date",
        "c_tenure_days",
    ) == [
        ("both", "All", "2024-02-05", "9999-12-31", 0),
        ("both", "Site", "2024-02-05", "9999-12-31", 0),
    ]
    other_users_df = filter_to_window(plan.dash_metrics, ONE_WEEK).where(
        "userid != 'both'"
    )
    assert to_sorted_tuples(
        other_users_df,
        "userid",
        "product",
        "metric_name",
        "metric_value_bin",
        "metric_value",
    ) == [("idle", "No usage", "No usage", "No usage", 0.0)]


def test_articles_count_once_per_section_unless_product_overrides_section(plan_of):
    plan = plan_of(
        activity=[
            hit("u", 9, content_id="moved"),
            hit("u", 10, content_id="moved", product="Kindle App"),
            hit("u", 9, content_id="expired"),
            hit("forced", 9, content_id="moved", product="Crosswords"),
            hit("no_id", 9),
        ],
        content_catalogue=[
            article("moved", "Sport"),
            article("moved", "SPORT"),
            article("expired", "Law", 151),
        ],
        content_reference=[{"article_id": "moved", "section_name": "World"}],
    )
    assert to_sorted_tuples(
        plan.section_counts, "userid", "final_section", "art_cnt"
    ) == [
        ("forced", "Puzzles", 1),
        ("no_id", "Other", 0),
        ("u", "Other", 1),
        ("u", "Sport", 1),
        ("u", "World", 1),
    ]


def test_legacy_sections_count_one_day_per_week_and_drop_world_without_news(plan_of):
    hits = [
        hit("with_news", 14, content_id="n"),
        hit("with_news", 14, content_id="w"),
        hit("with_news", 21, content_id="w"),
        hit("world_only", 14, content_id="w"),
        hit("other_day", 13, content_id="n"),
    ]
    plan = plan_of(
        LegacyRunPlan,
        activity=hits,
        content_catalogue=[article("n", "News"), article("w", "World")],
    )
    counts_df = filter_to_window(plan.section_windows, TWELVE_WEEKS)
    assert to_sorted_tuples(counts_df, "userid", "news_articles", "world_articles") == [
        ("with_news", 1, 1)
    ]


def test_legacy_rollup_duplicates_one_week_rows_and_zeroes_overall_dwell_time(plan_of):
    plan = plan_of(
        LegacyRunPlan,
        activity=[hit("u", 9, time_spent_secs=120.0)],
        account_snapshots=[snapshot("u", 9), snapshot("u", 60, mpc="TI1")],
    )
    assert to_sorted_tuples(
        filter_to_window(plan.engagement_rollup, ONE_WEEK),
        "product",
        "mpc_current",
        "dwell_time_value",
    ) == [
        ("All", "MP1", 0),
        ("All", "TI1", 0),
        ("Site", "MP1", 2),
        ("Site", "TI1", 2),
    ]


def test_sum_of_fractional_seconds_is_order_independent(spark, tmp_path):
    orderings = enumerate(permutations([29.4, 0.4, 0.2]))
    hits = [
        hit(str(user), 9, time_spent_secs=seconds)
        for user, durations in orderings
        for seconds in durations
    ]
    assert set(
        to_sorted_tuples(
            stages.usage_master(spark, write_inputs(tmp_path, activity=hits)),
            "dwell_mins",
        )
    ) == {(1.0,)}


def test_out_of_range_dwell_time_fails_rollup_and_is_reported_by_audit(spark, tmp_path):
    hits = [hit("u", 9, time_spent_secs=1e30), hit("u", 9, time_spent_secs=86_399.0)]
    data_dir = write_inputs(
        tmp_path, activity=hits, account_snapshots=[snapshot("u", 9)]
    )
    with pytest.raises(PySparkException, match="broken_timers"):
        stages.engagement_rollup(spark, data_dir)
    assert to_sorted_tuples(
        broken_timers(spark, data_dir), "userid", "hits", "longest_secs"
    ) == [("u", 1, 1e30)]
