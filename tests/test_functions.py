from datetime import date

import pytest
from pyspark.sql import functions as F

from readerpulse.functions.accounts import start_date
from readerpulse.functions.calendar import (
    is_weekend,
    sunday_of,
    week_ending,
    week_offset,
)
from readerpulse.functions.devices import device, device_type
from readerpulse.functions.numbers import engagement_bin, rounded_share
from readerpulse.functions.phrases import first_match
from readerpulse.functions.sections import (
    CATALOGUE_RULES,
    OTHER,
    SECTION_COLUMNS,
    TABLET_RULES,
)


def evaluate(spark, values, *expressions, name="x"):
    rows = (
        spark.range(1)
        .select(F.explode(F.lit(list(values))).alias(name))
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_weeks_end_on_sunday_in_any_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    dates = [date(2024, 1, 6), date(2024, 1, 7), date(2024, 1, 8), date(1969, 12, 31)]
    sundays = [date(2024, 1, 7), date(2024, 1, 7), date(2024, 1, 14), date(1970, 1, 4)]
    assert (
        evaluate(session, dates, week_ending("x"))
        == sundays
        == list(map(sunday_of, dates))
    )
    assert evaluate(session, dates, is_weekend("x")) == [True, True, False, False]


def test_week_offset_is_the_same_for_every_run_date_of_a_week(spark):
    run_dates = [date(2024, 2, 4), date(2024, 2, 5), date(2024, 2, 11)]
    assert evaluate(spark, run_dates, week_offset("x", F.lit(date(2024, 1, 28)))) == [
        7,
        14,
        14,
    ]


def test_device_uses_first_matching_rule(spark):
    expected = {
        "x iphone app": ("Mobile", "IPhone"),
        "iphone widget": ("Desktop", "IPhone"),
        "android tablet app": ("Tablet", "Android"),
        "ios app for ipad": ("Mobile", "IPhone"),
        "ipad app": ("Tablet", "IPad"),
        "kindle": ("Tablet", "Kindle"),
        "site": ("Desktop", "Website"),
        "": ("Unknown", "Unknown"),
    }
    assert evaluate(spark, expected, device("x"), device_type("x")) == list(
        expected.values()
    )


def test_section_uses_first_matching_phrase(spark):
    expected = {
        "news review": ("News", "News"),
        "front": ("News", "Other"),
        "home front": ("News", "Home"),
        "lifestyle": ("Life", "Life"),
        "transport": ("Sport", "Sport"),
        "the saturday review": ("Saturday_review", "Saturday_review"),
        None: ("Other", "Other"),
    }
    section_exprs = (
        first_match("x", CATALOGUE_RULES, OTHER),
        first_match("x", TABLET_RULES, OTHER),
    )
    assert evaluate(spark, expected, *section_exprs) == list(expected.values())
    assert len(set(SECTION_COLUMNS.values())) == 28


def test_phrases_are_matched_literally(spark):
    rules = [("50%", "percent"), ("it's \\", "quote")]
    assert evaluate(
        spark, ["50% off", "500", "it's \\"], first_match("x", rules, "-")
    ) == ["percent", "-", "quote"]


def test_start_date_is_null_unless_valid_iso_date(spark):
    valid_dates = ["2024-02-29", "2024-02-29T00:00:00", "2024-02-29 23:30:00-05:00"]
    # Synthetic dates, deliberately malformed for this test.
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        " 2024-02-09",
        "29/02/2024",
        "2024",
        "soon",
        "",
        None,
    ]
    actual = evaluate(
        spark, valid_dates + invalid_dates, start_date(), name="contract_start_date"
    )
    assert actual == [date(2024, 2, 29)] * len(valid_dates) + [None] * len(
        invalid_dates
    )


def test_shares_round_half_up_exactly(spark):
    assert evaluate(spark, [19, 60], rounded_share("x", "65", scale=100)) == [29, 92]
    assert evaluate(spark, [1, 3], rounded_share("x", "8", scale=100)) == [13, 38]
    assert evaluate(spark, [201], rounded_share("x", "400", scale=1000)) == [503]


def test_bin_lower_bound_is_inclusive_for_high_and_exclusive_for_medium(spark):
    assert evaluate(spark, [2, 3, 4], engagement_bin("x", "2", "4")) == [
        "1 - Low",
        "2 - Medium",
        "3 - High",
    ]
