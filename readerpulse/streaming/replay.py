"""Backfills a streaming job's tables by replaying archived data through it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.storage.concurrency import run_concurrently
from readerpulse.storage.files import HadoopFileSystem
from readerpulse.storage.scratch import temporary_folder
from readerpulse.streaming.job import StreamJob
from readerpulse.tuning import scale_parallelism

DEFAULT_DELIVERIES = 3

# Cap the file size so a delivery spreads evenly across tasks. Ids compress poorly with the default codec.
_FILE_OPTIONS = {"maxRecordsPerFile": 250_000, "compression": "zstd"}

# Arrival date column for each feed.
_ARRIVAL_DATES = {"activity": "load_date", "account_snapshots": "dt"}


def replay(job: StreamJob, deliveries: int = DEFAULT_DELIVERIES) -> DataFrame:
    """Replay the job's feeds in arrival order, split into equal date ranges, and return its result.

    The job restarts from its checkpoint for each delivery, as a scheduled job would. A delivery holds
    a fixed fraction of the archive, so parallelism is scaled to the size of the feeds.
    """
    fs = HadoopFileSystem(job.spark)
    if fs.exists(job.checkpoint):
        raise FileExistsError(
            f"{job.folder} has been fed before, so a replay would count its rows twice"
        )
    with scale_parallelism(job.inputs, *job.feeds), temporary_folder(
        job.spark, "replay"
    ) as folder:
        staging_dir = f"{folder}/waiting"
        landing_dir = f"{folder}/landing"
        for feed in job.feeds:
            _write_deliveries(
                job.inputs.read(feed),
                _ARRIVAL_DATES[feed],
                deliveries,
                f"{staging_dir}/{feed}",
            )
            fs.make_folder(f"{landing_dir}/{feed}")
        for delivery_id in range(deliveries):
            for feed in job.feeds:
                if fs.exists(
                    delivery_dir := f"{staging_dir}/{feed}/delivery={delivery_id}"
                ):
                    fs.rename(delivery_dir, f"{landing_dir}/{feed}/{delivery_id}")
            job.start(landing_dir).awaitTermination()
    return job.result()


def _write_deliveries(
    df: DataFrame, arrival_col: str, deliveries: int, folder: str
) -> None:
    """Write each delivery with its own date range filter, so no task has to buffer and sort its rows."""
    days = sorted(df.agg(F.collect_set(arrival_col)).first()[0])
    if not days:
        df.write.parquet(f"{folder}/delivery=0")
        return
    span_days = (days[-1] - days[0]).days + 1
    days_by_delivery: dict[int, list[date]] = {}
    for day in days:
        days_by_delivery.setdefault(
            (day - days[0]).days * deliveries // span_days, []
        ).append(day)

    def write_delivery(delivery_id: int) -> None:
        delivery = df.where(
            F.col(arrival_col).between(
                days_by_delivery[delivery_id][0], days_by_delivery[delivery_id][-1]
            )
        )
        delivery.write.options(**_FILE_OPTIONS).parquet(
            f"{folder}/delivery={delivery_id}"
        )

    run_concurrently(df.sparkSession, write_delivery, days_by_delivery)
