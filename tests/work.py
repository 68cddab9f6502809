"""Collect Spark execution metrics for a block of code from the session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class SparkWorkMetrics:
    events: list[dict] = field(default_factory=list)

    def scans(self, column: str) -> int:
        """Count the file scans that read the given column, across all queries."""
        plans = (
            event["sparkPlanInfo"]
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        )
        return sum(
            f"{column}:" in node["metadata"].get("ReadSchema", "")
            for plan in plans
            for node in _iter_plan_nodes(plan)
        )

    def shuffled_rows(self) -> int:
        tasks = (
            event["Task Metrics"]
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd"
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    def written_rows(self) -> int:
        tasks = (
            event["Task Metrics"]
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd"
        )
        return sum(task["Output Metrics"]["Records Written"] for task in tasks)

    def written_bytes(self) -> int:
        tasks = (
            event["Task Metrics"]
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd"
        )
        return sum(task["Output Metrics"]["Bytes Written"] for task in tasks)


@contextmanager
def measured(spark: SparkSession) -> Iterator[SparkWorkMetrics]:
    """Capture Spark events only while the block runs, since a log of the whole session would be very large."""
    sc = spark.sparkContext._jsc.sc()
    scheduler = spark._jvm.org.apache.spark.scheduler
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    metrics = SparkWorkMetrics()
    with TemporaryDirectory() as log_dir:
        log_uri = spark._jvm.java.net.URI(Path(log_dir).as_uri())
        listener = scheduler.EventLoggingListener(
            "events", sc.applicationAttemptId(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        metrics.events += map(
            json.loads, (Path(log_dir) / "events").read_bytes().splitlines()
        )


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
