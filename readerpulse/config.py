"""Business definitions shared by all jobs: date ranges, windows, metrics and labels."""

from dataclasses import dataclass
from datetime import date, timedelta

# Used when a job is not given a run date. No job reads the system clock.
DEFAULT_RUN_DATE = date(2024, 2, 5)

WEEK = timedelta(days=7)

ALL = "All"
NO_USAGE = "No usage"

# Engagement bins and their percentile thresholds.
LOW = "1 - Low"
MEDIUM = "2 - Medium"
HIGH = "3 - High"
LOW_PERCENTILE, HIGH_PERCENTILE = 33, 66


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of days, counted back from a run date."""

    oldest: int
    newest: int

    def first_day(self, run_date: date) -> date:
        return run_date - timedelta(days=self.oldest)

    def last_day(self, run_date: date) -> date:
        return run_date - timedelta(days=self.newest)


# Input date ranges for a run: twelve weeks of usage, followed by the week in which churn is measured.
USAGE_DAYS = DayRange(91, 8)
OUTCOME_DAYS = DayRange(7, 1)
TENURE_DAYS = DayRange(7, 2)
CATALOGUE_DAYS = DayRange(150, 8)

# Days from the Sunday of the latest usage week to the Sunday of the run date's week.
LATEST_WEEK_OFFSET = 14


@dataclass(frozen=True)
class UsageWindow:
    """A lookback window over a run's latest usage weeks, with the day counts used as percentage denominators."""

    weeks: int
    weekend_days: int
    weekdays: int

    @property
    def label(self) -> str:
        return f"Recent {self.weeks} week usage"

    @property
    def oldest_offset(self) -> int:
        """The maximum ``roll_cont_weeks`` within the window."""
        return LATEST_WEEK_OFFSET + 7 * (self.weeks - 1)

    @property
    def days(self) -> DayRange:
        return DayRange(USAGE_DAYS.newest + 7 * self.weeks - 1, USAGE_DAYS.newest)


ONE_WEEK = UsageWindow(1, weekend_days=2, weekdays=5)
TWO_WEEKS = UsageWindow(2, weekend_days=4, weekdays=10)
FOUR_WEEKS = UsageWindow(4, weekend_days=8, weekdays=20)
# Published history divides twelve weeks of usage by a thirteen-week quarter, so the maximum is 92 percent.
TWELVE_WEEKS = UsageWindow(12, weekend_days=26, weekdays=65)

# Ordered from shortest to longest; each window contains the preceding ones.
WINDOWS = (ONE_WEEK, TWO_WEEKS, FOUR_WEEKS, TWELVE_WEEKS)


@dataclass(frozen=True)
class Metric:
    """A binned usage metric: its published name, source column and prefix in wide tables."""

    name: str
    column: str
    prefix: str


ACTIVE_DAYS = Metric("Active Days", "active_days", "act_days")

# The fifteen binned metrics, in the column order of the wide metrics table.
METRICS = (
    ACTIVE_DAYS,
    Metric("Weekend", "weekend", "weekend"),
    Metric("Weekday", "weekday", "weekday"),
    Metric("Weekend_pct", "weekend_pct", "weekend_pct"),
    Metric("Weekday_pct", "weekday_pct", "weekday_pct"),
    Metric("Events", "events", "events"),
    Metric("Views", "views", "views"),
    Metric("Dwell_time", "dwell_mins", "dwell_time"),
    Metric("Search Views", "views_from_search", "search_views"),
    Metric("Comments", "comments", "comments"),
    Metric("Shares", "shares", "shares"),
    Metric("Video Starts", "video_starts", "video_starts"),
    Metric("Video Completes", "video_completes", "video_completes"),
    Metric("Favourite Adds", "favourite_adds", "favourite_adds"),
    Metric("Favourite Removes", "favourite_removes", "favourite_removes"),
)
