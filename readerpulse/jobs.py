"""Registry of batch and streaming jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from readerpulse.streaming.churn_labels import ChurnLabels
from readerpulse.streaming.inactivity import InactivityAlerts
from readerpulse.streaming.ingest import ActivityIngest
from readerpulse.streaming.live_bins import LiveBins
from readerpulse.streaming.summaries import (
    SectionReadership,
    SubscriberUsage,
    WeeklyUsage,
)
from readerpulse.streaming.visits import Visits

Job = Callable[..., DataFrame]

STREAMS = {
    "activity_ingest": ActivityIngest,
    "weekly_usage": WeeklyUsage,
    "section_readership": SectionReadership,
    "subscriber_usage": SubscriberUsage,
    "churn_labels": ChurnLabels,
    "live_bins": LiveBins,
    "visits": Visits,
    "inactivity_alerts": InactivityAlerts,
}

_JOB_PACKAGES = ("plans", "sources", "reports", "models", "streaming")


def find_jobs() -> dict[str, Job]:
    """Discover all public functions that require exactly ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"readerpulse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
