"""Tests for views, reports and audits using small synthetic datasets and hand-calculated expected values."""

import pytest

from readerpulse.config import HIGH, LOW, MEDIUM, NO_USAGE, ONE_WEEK, TWELVE_WEEKS
from readerpulse.jobs import find_jobs
from readerpulse.operators.periods import filter_to_window
from tests.compare import to_sorted_tuples
from tests.tables import article, day, hit, snapshot, write_inputs

JOBS = find_jobs()
ACTIVE_DAYS_METRIC = "Active Days"
ACTIVE_DAYS_FILTER = f"metric_name IN ('{ACTIVE_DAYS_METRIC}', 'Users', '{NO_USAGE}')"


def assert_rows(result, columns, expected):
    actual = to_sorted_tuples(result, *columns.split())
    assert sorted(actual, key=str) == [
        pytest.approx(row) for row in sorted(expected, key=str)
    ]


@pytest.fixture(scope="module")
def five_subscribers(tmp_path_factory):
    """Write inputs where ann, dan and bob have 3, 2 and 1 active days last week, bob and cat churn, eve is dormant."""
    contracts = {
        "ann": {},
        "bob": {"contract_start_date": "2023-02-06"},
        "cat": {"contract_start_date": "soon"},
        "dan": {"mpc": "TI1", "print_or_digi_flag": "Print"},
        "eve": {},
    }
    views = [
        ("ann", 9, "n"),
        ("ann", 10, "n"),
        ("ann", 11, "s"),
        ("bob", 9, "n"),
        ("dan", 9, "s"),
        ("dan", 10, "s"),
    ]
    mobile_hits = [
        hit("ann", 9, content_id="n", product="iPhone App"),
        hit("eve", 40, product="iPhone App"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("five"),
        activity=[
            *(hit(user, days, content_id=key) for user, days, key in views),
            *mobile_hits,
            hit("eve", 40),
        ],
        account_snapshots=[
            *(snapshot(user, 10, **contract) for user, contract in contracts.items()),
            *(snapshot(user, 3, **contracts[user]) for user in ("ann", "dan", "eve")),
        ],
        content_catalogue=[article("n", "News"), article("s", "Sport")],
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_inputs(tmp_path, **tables))


LAST_WEEK_CASES = {
    "dash_product_view": (
        f"{ACTIVE_DAYS_FILTER} AND product != 'Site'",
        "product metric_name metric_value_bin value",
        [
            *(
                ("All", ACTIVE_DAYS_METRIC, level, mean)
                for level, mean in ((LOW, 1), (MEDIUM, 2), (HIGH, 3))
            ),
            *(("All", "Users", level, 1) for level in (LOW, MEDIUM, HIGH)),
            ("iPhone App", ACTIVE_DAYS_METRIC, HIGH, 1),
            ("iPhone App", "Users", HIGH, 1),
            (NO_USAGE, NO_USAGE, NO_USAGE, 2),
        ],
    ),
    "dash_pack_view": (
        ACTIVE_DAYS_FILTER,
        "mpc_current metric_name metric_value_bin value",
        [
            ("MP1", ACTIVE_DAYS_METRIC, LOW, 1),
            ("MP1", ACTIVE_DAYS_METRIC, HIGH, 7 / 3),
            ("MP1", "Users", LOW, 1),
            ("MP1", "Users", HIGH, 1),
            ("MP1", NO_USAGE, NO_USAGE, 2),
            ("TI1", ACTIVE_DAYS_METRIC, MEDIUM, 2),
            ("TI1", "Users", MEDIUM, 1),
        ],
    ),
    "churn_rate_by_pack": (
        ACTIVE_DAYS_FILTER,
        "mpc_type metric_value_bin outcome_churn_rate",
        [("Digital", LOW, 1), ("Digital", NO_USAGE, 0.5)],
    ),
    "churn_rate_by_product": (
        ACTIVE_DAYS_FILTER,
        "product metric_value_bin outcome_churn_rate",
        [("All", LOW, 1), ("Site", LOW, 1), (NO_USAGE, NO_USAGE, 0.5)],
    ),
    "churn_by_tenure": (
        "true",
        "tenure_band act_days_cat subscribers churners",
        [
            *(("365-1094", level, 1, 0) for level in (HIGH, MEDIUM, NO_USAGE)),
            ("90-364", LOW, 1, 1),
            ("Unknown", NO_USAGE, 1, 1),
        ],
    ),
    "churn_by_section": (
        "true",
        "final_section readers churners churn_rate other_churn_rate lift",
        [("News", 2, 1, 0.5, 1 / 3, 1.25), ("Sport", 2, 0, 0, 2 / 3, 0)],
    ),
    "device_mix_churn": (
        "true",
        "mpc_type_current device_mix subscribers churners mean_active_days",
        [
            ("Digital", "Desktop+Mobile", 1, 0, 3),
            ("Digital", "Desktop", 1, 1, 1),
            ("Digital", NO_USAGE, 2, 1, 0),
            ("Print", "Desktop", 1, 0, 2),
        ],
    ),
    "dash_subtotals": (
        "product = 'All' AND 'All' IN (mpc_type_current, device)",
        "mpc_type_current device subscribers churners",
        [
            ("All", "All", 5, 2),
            ("All", "Desktop", 3, 1),
            ("All", "Mobile", 1, 0),
            ("All", NO_USAGE, 2, 1),
            ("Digital", "All", 4, 2),
            ("Print", "All", 1, 0),
        ],
    ),
    "product_overlap": (
        "true",
        "product_a product_b users_a users_b users_both jaccard",
        [("iphone app", "site", 1, 3, 1, 1 / 3)],
    ),
    "bin_migration": (
        ACTIVE_DAYS_FILTER,
        "from_bin to_bin users share",
        [(NO_USAGE, level, 1, 1 / 3) for level in (LOW, MEDIUM, HIGH)],
    ),
    "legacy_parity_report": (
        "new_total > 0",
        "column_name users users_differing new_total legacy_total max_difference",
        [("news_articles", 3, 2, 2, 0, 1), ("sport_articles", 3, 2, 2, 0, 1)],
    ),
    "section_rollup_legacy": (
        "userid = 'ann'",
        "act_days_value events_value news_articles",
        [(3, 4, 0)] * 2,
    ),
    "dash_metrics_legacy": (
        "userid = 'cat'",
        "metric_name outcome_churn",
        [(NO_USAGE, 1)] * 2,
    ),
}

ALL_WEEKS_CASES = {
    "pre_churn_trajectory": (
        "roll_cont_weeks = 14",
        "outcome_churn subscribers readers mean_active_days median_views",
        [(0, 3, 2, 5 / 3, 2), (1, 2, 1, 0.5, 0.5)],
    ),
    "dormant_subscribers": (
        "true",
        "userid last_active days_idle last_product",
        [("eve", day(40), 40, "iphone app")],
    ),
    "section_affinity": (
        "true",
        "userid articles top_section top_share top_index entropy",
        [
            ("ann", 2, "News", 0.5, 1, 1),
            ("bob", 1, "News", 1, 2, 0),
            ("dan", 1, "Sport", 1, 2, 0),
        ],
    ),
    "section_weeks": (
        "true",
        "userid period_active news_articles sport_articles",
        [
            ("ann", day(8), 1, 1),
            ("bob", day(8), 1, 0),
            ("dan", day(8), 0, 1),
            ("eve", day(36), 0, 0),
        ],
    ),
    "threshold_drift": (
        f"{ACTIVE_DAYS_FILTER} AND product = 'All' AND product_usage_duration = '{TWELVE_WEEKS.label}'",
        "previous_users users previous_high high users_change high_change",
        [(1, 4, 1, 1.98, 3, 0.98)],
    ),
}


@pytest.mark.parametrize("name", [*LAST_WEEK_CASES, *ALL_WEEKS_CASES])
def test_report_returns_expected_rows(spark, five_subscribers, name):
    condition, columns, expected = (LAST_WEEK_CASES | ALL_WEEKS_CASES)[name]
    result = JOBS[name](spark, five_subscribers).where(condition)
    assert_rows(
        filter_to_window(result, ONE_WEEK) if name in LAST_WEEK_CASES else result,
        columns,
        expected,
    )


def test_subscription_spell_ends_after_gap_of_seven_days_but_not_six(run):
    rows = [
        snapshot("six", 20),
        snapshot("six", 13),
        snapshot("seven", 20),
        snapshot("seven", 12),
        snapshot(None, 6),
    ]
    assert_rows(
        run("subscription_spells", account_snapshots=rows),
        "userid spell_number active_days days_away is_ended",
        [
            ("six", 1, 2, None, True),
            ("seven", 1, 1, None, True),
            ("seven", 2, 1, 7, False),
        ],
    )


def test_survival_treats_ongoing_spells_as_censored(run):
    active = {"old": [40], "short": [30], "running": [2, 1], "long": [30, 28]}
    assert_rows(
        run(
            "subscription_survival",
            account_snapshots=[
                snapshot(u, n) for u, days in active.items() for n in days
            ],
        ),
        "duration_days at_risk ended censored survival",
        [(1, 3, 1, 0, 2 / 3), (2, 2, 0, 1, 2 / 3), (3, 1, 1, 0, 0)],
    )


def test_entitlement_uses_snapshots_up_to_six_days_old(run):
    rows = [
        snapshot("six", 15),
        snapshot("seven", 16),
        snapshot("paused", 9, subscription_status_code="Suspended"),
    ]
    hits = [hit(user, 9) for user in ("six", "seven", "paused", "later")]
    assert_rows(
        run(
            "usage_by_entitlement",
            activity=hits,
            account_snapshots=[*rows, snapshot("later", 8)],
        ),
        "entitlement hits users",
        [("Digital", 1, 1), ("Inactive", 1, 1), ("None", 2, 2)],
    )


def test_weekly_movement_distinguishes_returning_from_new_subscribers(run):
    rows = [
        snapshot("back", 22),
        snapshot("back", 8),
        snapshot("new", 15),
        snapshot("new", 8),
    ]
    assert_rows(
        run("weekly_subscriber_movement", account_snapshots=rows),
        "period_active subscribers retained joined returned churned churn_rate",
        [
            (day(22), 1, 0, 1, 0, 0, None),
            (day(15), 1, 0, 1, 0, 1, 1),
            (day(8), 2, 1, 0, 1, 0, 0),
        ],
    )


def test_cohort_retention_counts_activity_only_while_subscribed(run):
    rows = [snapshot("old", 22), snapshot("a", 15), snapshot("b", 15), snapshot("a", 8)]
    assert_rows(
        run(
            "cohort_retention",
            account_snapshots=rows,
            activity=[hit("a", 9), hit("b", 9)],
        ),
        "cohort_week weeks_since cohort_size subscribed reading retention",
        [(day(15), 0, 2, 2, 0, 1), (day(15), 1, 2, 1, 1, 0.5)],
    )


def test_pack_migration_requires_consecutive_weeks(run):
    rows = [snapshot("mover", 36), snapshot("mover", 29, mpc="TI1")]
    rows += [snapshot("gap", 36), snapshot("gap", 22, mpc="TI1")]
    assert_rows(
        run(
            "pack_migration",
            account_snapshots=rows,
            activity=[hit("mover", n) for n in (50, 49, 36, 30, 15, 14)],
        ),
        "from_mpc to_mpc moves mean_days_before mean_days_after",
        [("MP1", "TI1", 1, 2, 1)],
    )


def test_win_back_is_counted_within_four_weeks(run):
    rows = [
        snapshot("back", 50),
        snapshot("back", 15),
        snapshot("late", 50),
        snapshot("late", 8),
    ]
    assert_rows(
        run("churn_win_back", account_snapshots=rows, activity=[hit("back", 44)]),
        "kept_reading lapses won_back mean_weeks_away",
        [(True, 1, 1, 4), (False, 1, 0, None)],
    )


def test_churn_risk_compounds_weekly(run):
    result = run(
        "churn_risk_by_state",
        account_snapshots=[snapshot("a", 15), snapshot("b", 15), snapshot("a", 8)],
    )
    expected = [(1, 2, 0.5, 0.5), (2, 2, 0.75, 0.75), (3, 2, 0.875, 0.875)]
    assert_rows(
        result.where("horizon_weeks <= 3"),
        "horizon_weeks moves churn_probability expected_weeks",
        expected,
    )


def test_snapshot_audit_duplicate_and_low_volume_threshold_boundaries(run):
    customers = {9: "abcde", 8: "abcd", 7: "abc", 5: "abcc", 4: "abcdd"}
    rows = [
        snapshot(user, days_back)
        for days_back, users in customers.items()
        for user in users
    ]
    verdicts = {9: "ok", 8: "ok", 7: "short", 6: "missing", 5: "doubled", 4: "ok"}
    expected = [(day(days_back), verdict) for days_back, verdict in verdicts.items()]
    assert_rows(
        run("snapshot_feed_audit", account_snapshots=rows), "dt verdict", expected
    )


def test_watchlist_includes_exact_50_percent_decline_and_breaks_ties_by_userid(run):
    days = {"b": (8, 2), "a": (8, 2), "gone": (8, 0), "steady": (8, 3), "rare": (7, 0)}
    hits = [
        hit(user, n)
        for user, (old, new) in days.items()
        for n in (*range(40, 40 + old), *range(10, 10 + new))
    ]
    rows = [snapshot(user, days_back) for user in days for days_back in (10, 3)]
    assert_rows(
        run("engagement_decline_watchlist", activity=hits, account_snapshots=rows),
        "userid decline priority",
        [("gone", 1, 1), ("a", 0.5, 2), ("b", 0.5, 3)],
    )


def test_longest_streak_breaks_ties_by_earliest_start(run):
    assert_rows(
        run("reading_streaks", activity=[hit("u", n) for n in (22, 21, 21, 15, 14, 8)]),
        "active_days streaks longest_streak longest_start current_streak longest_gap",
        [(5, 3, 2, day(22), 1, 5)],
    )


def test_articles_rank_by_readers_then_views_then_content_id(run):
    readers_by_article = {"wide": "ab", "deep": "aaa", "y": "a", "x": "a"}
    hits = [
        hit(user, 9, content_id=key)
        for key, users in readers_by_article.items()
        for user in users
    ]
    expected = [(1, "wide"), (2, "deep"), (3, "x"), (4, "y")]
    assert_rows(
        run("top_articles_by_section", activity=hits), "place content_id", expected
    )


def test_user_drops_out_of_rolling_7d_count_after_seven_days(run):
    result = run("rolling_active_users", activity=[hit("a", 17), hit("b", 10)])
    assert_rows(
        result.where(f"device = 'All' AND activity_date >= '{day(11)}'"),
        "activity_date users_1d users_7d users_28d stickiness",
        [(day(11), 0, 1, 1, 0), (day(10), 1, 1, 2, 0.5)],
    )


def test_session_spans_midnight_and_uses_first_view_as_entry_article(run):
    hits = [
        hit(
            "u",
            10,
            "23:50",
            event_type="7",
            content_id="not_a_view",
            time_spent_secs=-1.0,
        ),
        hit(
            "u",
            10,
            "23:55",
            content_id="z",
            previous_hit_page_name="search results",
            time_spent_secs=4.0,
        ),
        hit("u", 10, "23:55", content_id="a"),
        hit("u", 9, "00:05", content_id="a", time_spent_secs=1.5),
    ]
    assert_rows(
        run("session_summary", activity=[row | {"session_id": "s"} for row in hits]),
        "events views search_views articles entry_article dwell_secs is_bounce",
        [(4, 3, 1, 2, "z", 5.5, False)],
    )


def test_subscriber_counts_as_hidden_only_without_listed_product_hits(run):
    hits = [
        hit("hidden", 9, product="Site "),
        hit("seen", 20, product="SITE "),
        hit("seen", 9),
    ]
    assert_rows(
        run(
            "unlisted_products",
            activity=hits,
            account_snapshots=[snapshot("hidden", 9), snapshot("seen", 9)],
        ),
        "product_name hits users first_seen hidden_subscribers listed_if_trimmed",
        [("site ", 2, 2, day(20), 1, True)],
    )


def test_section_coverage_assigns_one_category_per_hit(run):
    hits = [
        *(hit("u", 9, content_id=key) for key in (None, "?", "two", "odd", "one")),
        hit("u", 9, product="Club"),
    ]
    catalogue = [
        article("two", "News"),
        article("two", "Sport"),
        article("odd", "?"),
        article("one", "Law"),
    ]
    assert_rows(
        run("section_coverage_audit", activity=hits, content_catalogue=catalogue),
        "product_name coverage hit_share",
        [
            ("club", "forced", 1),
            *(
                ("site", kind, 0.2)
                for kind in ("no_id", "unknown", "several", "other", "single")
            ),
        ],
    )


def test_first_matching_section_rule_takes_precedence(run):
    reference = [{"article_id": "b", "section_name": "Front"}]
    assert_rows(
        run(
            "section_rule_audit",
            content_catalogue=[article("a", "News Review")] * 2,
            content_reference=reference,
        ),
        "source phrase winning_phrase source_rows articles",
        [
            ("catalogue", "news", "news", 2, 1),
            ("catalogue", "news review", "news", 2, 1),
            ("reference", "none", "none", 1, 1),
        ],
    )


def test_arrival_lag_uses_earliest_load_date_for_duplicate_hits(run):
    duplicated_hit = hit("u", 20)
    hits = [
        duplicated_hit,
        duplicated_hit | {"load_date": day(1)},
        hit("u", 20, load_date=day(17)),
    ]
    assert_rows(
        run("late_arrival_profile", activity=hits),
        "lag_days hits arrived_share",
        [(0, 1, 0.5), (3, 1, 1)],
    )


def test_account_is_abnormal_strictly_above_five_percent_of_traffic(run):
    hits = [
        *(hit(str(i), 9) for i in range(35)),
        *[hit("at", 9)] * 2,
        *[hit("above", 9)] * 3,
    ]
    assert_rows(
        run("abnormal_accounts", activity=hits),
        "userid median_events event_share",
        [("above", 1, 3 / 40)],
    )


def test_anonymous_hit_is_attributed_to_next_signed_in_user_in_session(run):
    events = [
        (None, 10, "08:00"),
        ("b", 9, "09:00"),
        ("a", 9, "09:00"),
        (None, 9, "09:00"),
        (None, 9, "09:01"),
    ]
    hits = [
        hit(user, days_back, hit_time, session_id="s", time_spent_secs=2.0)
        for user, days_back, hit_time in events
    ]
    assert_rows(
        run("signin_stitching", activity=hits),
        "userid events gained_events gained_secs",
        [("a", 1, 2, 4)],
    )


def test_subscription_attribution_uses_two_week_lookback(run):
    views = [(25, "s"), (24, "n"), (11, "n"), (11, "s"), (10, "s")]
    assert_rows(
        run(
            "subscription_attribution",
            activity=[hit("u", days_back, content_id=key) for days_back, key in views],
            account_snapshots=[
                snapshot("old", 24),
                snapshot("too_soon", 11),
                snapshot("u", 10),
                snapshot("idle", 10),
            ],
            content_catalogue=[article("n", "News"), article("s", "Sport")],
        ),
        "final_section spells even_credit first_credit last_credit",
        [
            ("News", 1, 2 / 3, 1, 0.5),
            ("Sport", 1, 1 / 3, 0, 0.5),
            (NO_USAGE, 1, 1, 1, 1),
        ],
    )
