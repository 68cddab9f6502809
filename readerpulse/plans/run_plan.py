"""Table definitions and dependencies for the weekly run."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.config import ALL, CATALOGUE_DAYS, NO_USAGE, USAGE_DAYS, UsageWindow
from readerpulse.operators import (
    audience,
    dashboard,
    legacy,
    metrics,
    outcomes,
    rollups,
    sections,
    usage,
)
from readerpulse.operators.joins import is_small
from readerpulse.operators.periods import (
    expand_to_runs,
    expand_to_spans,
    filter_to_window_weeks,
    filter_to_window,
)
from readerpulse.plans.journal import RunJournal
from readerpulse.plans.tables import EXTRACTS, HISTORIES, PUBLISHED_TABLES
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.storage.scratch import materialize
from readerpulse.storage.warehouse import Warehouse

# Spark config key for the weekly run's output directory. When set, reports and models reuse its tables.
PUBLISHED_DIR_SETTING = "spark.readerpulse.publishedDir"


class RunPlan:
    """Table definitions for one or more run dates, each built on first access.

    Tables stay lazy unless a downstream table reads them twice, in which case they are materialized once. With
    multiple run dates, each source is still scanned and shuffled once, and ``period_current`` identifies the run.
    """

    by_product = True
    legacy_faults = False

    def __init__(self, inputs: Inputs, *run_dates: date) -> None:
        if not run_dates:
            raise ValueError("A plan needs at least one run date")
        self.inputs = inputs
        self.run_dates = sorted(set(run_dates))
        self._stored: set[str] = set()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        *run_dates: date,
        published_dir: str | None = None
    ) -> Self:
        """Create a plan over the input tables in ``data_dir``, reusing published tables where possible.

        A table is reused only if it comes from a completed run with the same date, sources and rules, and has not
        been overwritten since.
        """
        plan = cls(Inputs(spark, data_dir), *run_dates)
        published_dir = spark.conf.get(PUBLISHED_DIR_SETTING, None) or published_dir
        if published_dir and len(plan.run_dates) == 1:
            warehouse = Warehouse(spark, published_dir)
            journal = RunJournal(warehouse, *plan.run_dates)
            if journal.setup == plan.setup:
                for table in filter(journal.vouches_for, PUBLISHED_TABLES):
                    plan.reuse(warehouse, table)
        return plan

    @property
    def setup(self) -> dict:
        """The configuration that, together with the run dates, determines the plan's output."""
        return {
            "sources": {table: self.inputs.source(table).location for table in SCHEMAS},
            "loaded_by": self.inputs.loaded_by and str(self.inputs.loaded_by),
            "legacy_faults": self.legacy_faults,
        }

    def reuse(self, warehouse: Warehouse, name: str) -> None:
        """Reuse a table already published for the plan's run dates instead of recomputing it."""
        if name not in EXTRACTS:
            df = (
                warehouse.read_runs(name, self.run_dates)
                if name in HISTORIES
                else warehouse.read(name)
            )
            keep_all_rows = self.by_product or "product" not in df.columns
            self.use(
                name,
                df if keep_all_rows else df.where(F.col("product").isin(ALL, NO_USAGE)),
            )

    def table(self, name: str) -> DataFrame:
        """Return one of the plan's tables by name."""
        return getattr(self, name)

    def use(self, name: str, stored_df: DataFrame) -> None:
        """Register a materialized copy of a table for downstream tables to read."""
        setattr(self, name, stored_df)
        self._stored.add(name)

    def has_stored(self, name: str) -> bool:
        return name in self._stored

    def stored(self, name: str) -> DataFrame:
        """Return a table's stored copy, materializing it in scratch storage if there is none yet."""
        if not self.has_stored(name):
            self.use(name, materialize(self.table(name), name))
        return self.table(name)

    def subscribers(self, window: UsageWindow) -> DataFrame:
        """Return the ``outcome_status`` rows for one window, scanning only the required dates."""
        if self.has_stored("outcome_status"):
            return filter_to_window(self.outcome_status, window)
        contracts = outcomes.aggregate_contracts_by_run(
            self.inputs.snapshots, self.run_dates, window.days
        )
        return filter_to_window(outcomes.outcome_status(contracts), window)

    def overall_usage(self, window: UsageWindow) -> DataFrame:
        """Return the 'All' product rows of ``window_usage`` for one window, scanning only the required dates."""
        if self.has_stored("window_usage"):
            return filter_to_window(self.window_usage, window).where(
                F.col("product") == ALL
            )
        weekly = usage.usage_master(
            filter_to_window_weeks(self.audience, window, self.run_dates),
            by_product=False,
        )
        return filter_to_window(usage.window_usage(weekly), window)

    @cached_property
    def raw_hits(self) -> DataFrame:
        """The clickstream filtered to the usage date range spanning all runs."""
        date_range = USAGE_DAYS.first_day(self.run_dates[0]), USAGE_DAYS.last_day(
            self.run_dates[-1]
        )
        return self.inputs.activity.where(F.col("activity_date").between(*date_range))

    @cached_property
    def audience(self) -> DataFrame:
        return audience.audience(
            self.inputs.activity, self.inputs.product_rules, self.run_dates
        )

    @cached_property
    def span_hits(self) -> DataFrame:
        """Audience hits for all runs. Runs that cover a hit's entire week share a single row for that hit."""
        return expand_to_spans(
            audience.listed_hits(self.inputs.activity, self.inputs.product_rules),
            self.run_dates,
        )

    @cached_property
    def usage_master(self) -> DataFrame:
        if len(self.run_dates) == 1:
            return usage.usage_master(self.audience, self.by_product)
        return usage.usage_master_for_runs(
            self.span_hits, self.run_dates, self.by_product
        )

    @cached_property
    def window_usage(self) -> DataFrame:
        return usage.window_usage(self.usage_master)

    @cached_property
    def ranked_usage(self) -> DataFrame:
        """The ``window_usage`` columns needed for binning. Sessions are expensive to count and are not ranked."""
        return self.window_usage.drop("sessions")

    @cached_property
    def metric_thresholds(self) -> DataFrame:
        return metrics.metric_thresholds(
            metrics.unpivot_positive_metrics(self.ranked_usage)
        )

    @cached_property
    def metrics_binned(self) -> DataFrame:
        return metrics.metrics_binned(*self._usage_and_thresholds())

    @cached_property
    def metrics_wide(self) -> DataFrame:
        return metrics.metrics_wide(*self._usage_and_thresholds())

    @cached_property
    def contracts(self) -> DataFrame:
        return outcomes.aggregate_contracts_by_run(
            self.inputs.snapshots, self.run_dates
        )

    @cached_property
    def outcome_status(self) -> DataFrame:
        return outcomes.outcome_status(self.contracts)

    @cached_property
    def engagement_rollup(self) -> DataFrame:
        return rollups.engagement_rollup(self.metrics_wide, self.outcome_status)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The catalogue rows within each run's date range."""
        return expand_to_runs(
            self.inputs.catalogue, "dt", CATALOGUE_DAYS, self.run_dates
        )

    @cached_property
    def content_sections(self) -> DataFrame:
        if len(self.run_dates) == 1:
            return sections.content_sections(
                self.catalogue, self.inputs.tablet_articles
            )
        tablet = self.inputs.tablet_articles.withColumn(
            "period_current", F.explode(F.lit(self.run_dates))
        )
        return sections.content_sections(self.catalogue, tablet, by=["period_current"])

    @cached_property
    def section_lookup(self) -> DataFrame:
        """``content_sections`` for joins, materialized unless it covers one run and is estimated to be small."""
        if len(self.run_dates) == 1 and is_small(self.content_sections):
            return self.content_sections
        return self.stored("content_sections")

    @cached_property
    def placed_hits(self) -> DataFrame:
        return sections.assign_hit_sections(
            self.audience, self.section_lookup, raw_hits=self.raw_hits
        )

    @cached_property
    def section_counts(self) -> DataFrame:
        if len(self.run_dates) == 1:
            return sections.section_counts(self.placed_hits)
        hits = audience.listed_hits(self.inputs.activity, self.inputs.product_rules)
        return sections.section_counts_by_run(
            hits, self.section_lookup, self.run_dates, self.raw_hits
        )

    @cached_property
    def section_windows(self) -> DataFrame:
        return sections.section_windows(self.section_counts)

    @cached_property
    def section_rollup(self) -> DataFrame:
        return rollups.section_rollup(self.engagement_rollup, self.section_windows)

    @cached_property
    def dash_metrics(self) -> DataFrame:
        return dashboard.dash_metrics(
            self.outcome_status, *self._usage_and_thresholds()
        )

    @cached_property
    def dash_product_view(self) -> DataFrame:
        return dashboard.product_view(self.dash_metrics)

    @cached_property
    def dash_pack_view(self) -> DataFrame:
        return dashboard.pack_view(self.dash_metrics)

    @cached_property
    def churn_rate_by_pack(self) -> DataFrame:
        return dashboard.churn_rate_by_pack(self.dash_metrics)

    @cached_property
    def churn_rate_by_product(self) -> DataFrame:
        return dashboard.churn_rate_by_product(self.dash_metrics)

    def _usage_and_thresholds(self) -> tuple[DataFrame, DataFrame]:
        usage_df = (
            self.ranked_usage
            if self.has_stored("window_usage")
            else self.stored("ranked_usage")
        )
        return usage_df, self.stored("metric_thresholds")


class OverallRunPlan(RunPlan):
    """A run plan restricted to product 'All', for jobs that need no per-product breakdown."""

    by_product = False


class LegacyRunPlan(RunPlan):
    """A run plan that reproduces the legacy job's bugs, which propagate to the rollups and the dashboard table."""

    legacy_faults = True

    @cached_property
    def usage_master(self) -> DataFrame:
        return legacy.drop_overall_dwell(super().usage_master)

    @cached_property
    def outcome_status(self) -> DataFrame:
        return legacy.with_mislabelled_outcomes(outcomes.outcome_status(self.contracts))

    @cached_property
    def section_windows(self) -> DataFrame:
        return sections.section_windows(
            legacy.single_day_section_counts(self.placed_hits)
        )
