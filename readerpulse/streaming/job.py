"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SCHEMAS
from readerpulse.storage.batch_table import BatchTable

# By default Spark ignores files over a week older than the newest one, even if they have only just arrived.
# maxBytesPerTrigger caps the micro-batch size when processing a backlog.
_FEED_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFileAge": "3650d",
    "maxBytesPerTrigger": 256 * 2**30,
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet feeds and store their tables and checkpoint under ``folder``.

    Spark replays an incomplete micro-batch with the same batch id and rows, and the tables skip batch ids they
    have already committed. Together these give exactly-once semantics, regardless of where the job stops.
    ``inputs`` supplies the static tables, such as the product list.
    """

    feeds: tuple[str, ...] = ("activity",)

    def __init__(self, inputs: Inputs, folder: str) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw streams, one per feed, into the input for :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def fixed_table(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` when the job is first set up. On restart, ignore ``df`` and return the existing snapshot."""
        table = BatchTable(self.spark, f"{self.folder}/{name}")
        table.replace(0, df)
        return table.read()

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Stream from ``<landing_dir>/<feed>``, at a trigger interval such as '1 hour' or else until caught up."""
        streams = (
            self.spark.readStream.schema(SCHEMAS[feed])
            .options(**_FEED_OPTIONS)
            .parquet(f"{landing_dir}/{feed}")
            for feed in self.feeds
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def advance_event_time(current: date | None, observed: date | None) -> date | None:
    """Return the later of the current and observed event dates. Either may be None."""
    return max(filter(None, (current, observed)), default=None)
