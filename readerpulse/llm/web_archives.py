"""Read and write WACZ web archives: ZIP packages with WARC files under ``archive/`` and CDXJ under ``indexes/``.

Packages are read in place, without extraction. Tasks use ``pyarrow.fs``, so the directory must be on a supported
filesystem accessible to all executors: a shared mount, HDFS or an object store. A corrupt package fails the job
with an error that includes its path.
"""

import gzip
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from hashlib import sha256
from itertools import chain
from math import ceil
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readerpulse.llm.warc import (
    RECORD_SCHEMA,
    format_index_line,
    build_page_record,
    parse_records,
    encode_target_uri,
)
from readerpulse.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    iter_zip_members,
)
from readerpulse.operators.joins import broadcast_if_small, lookup_join
from readerpulse.storage.files import SUCCESS_MARKER, HadoopFileSystem
from readerpulse.storage.scratch import materialize, materialized

_WARC_NAME = "data.warc.gz"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_PACKAGES_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to an empty directory and return the package list.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` stores the payload and the
    others become revisit records. A null html becomes an empty payload, and a null url becomes ``about:blank``. A row
    with a null ID is always a response record, and duplicate rows produce duplicate records. Other columns are
    ignored. Empty input produces no packages.

    Each package is renamed to its final path only once complete, and a retried task writes to the same paths.
    """
    fs = HadoopFileSystem(pages.sparkSession)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.make_folder(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        for package_index, first_row in enumerate(rows):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{package_index:04d}.wacz"
            )
            record_count = _write_package(
                output_dir, name, chain([first_row], rows), captured_at, package_bytes
            )
            yield pa.record_batch(
                {"package": [f"{output_dir}/{name}"], "records": [record_count]}
            )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length(payload) >= min_revisit_bytes
    )
    dedup_key = F.when(can_deduplicate, F.sha2(payload, 256))
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), dedup_key.alias("key")
    )
    key_stats = (
        hashed.dropna(subset="key")
        .groupBy("key")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("rows"))
    )
    with materialized(
        key_stats.where("rows > 1").drop("rows"), "originals"
    ) as originals:
        joined = lookup_join(
            hashed, originals, ["key"], "left", spread_by=["page_id", "url"]
        )
        records = joined.selectExpr(
            "page_id", "url", "payload", "nullif(last, page_id) AS original_id"
        )
        sorted_records = records.sortWithinPartitions("page_id", "url", "payload")
        packages = materialize(
            sorted_records.mapInArrow(write_partition, "package string, records long"),
            "packages",
        )
    fs.write_text(f"{output_dir}/{SUCCESS_MARKER}")
    return packages


def list_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``package``, ``name``, ``method``, ``start`` and ``length`` for each .wacz and .zip file member."""
    listing = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    packages = listing.select(F.col("_metadata.file_path").alias("package"))

    def read_members(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        return (row | member._asdict() for member in iter_zip_members(file))

    schema = "package string, name string, method int, start long, length long"
    return materialize(_map_package_reads(packages, read_members, schema), "members")


def read_index(members: DataFrame) -> DataFrame:
    """Return the ``url`` and byte range of each indexed record, using the columns of :func:`list_members`."""

    def parse_entries(file: pa.NativeFile, member: dict) -> Iterator[dict]:
        for line in _open_range(file, member):
            if not line.startswith(b"!") and (json_start := line.find(b" {")) >= 0:
                entry = json.loads(line[json_start:])
                location = {
                    "filename": entry["filename"],
                    "offset": int(entry["offset"]),
                    "size": int(entry["length"]),
                }
                yield {
                    "package": member["package"],
                    "url": entry.get("url"),
                    **location,
                }

    indexes = members.where(F.col("name").rlike(r"\.cdxj?(\.gz)?$"))
    repartitioned = _repartition_ranges(indexes, indexes.count() / _PACKAGES_PER_TASK)
    entries = _map_package_reads(
        repartitioned,
        parse_entries,
        "package string, url string, filename string, offset long, size long",
    )
    warcs = _filter_warc_members(members).withColumn(
        "filename", F.substring_index("name", "/", -1)
    )
    normalized = entries.withColumn("filename", F.substring_index("filename", "/", -1))
    joined = normalized.join(
        broadcast_if_small(warcs.where(F.col("method") == STORED)),
        ["package", "filename"],
    )
    return joined.selectExpr(
        "url", "package", "name", "method", "start + offset AS start", "size AS length"
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read the records in the given byte ranges, such as :func:`read_index` output filtered to a few URLs."""
    return _map_package_reads(
        ranges,
        lambda file, byte_range: parse_records(_open_range(file, byte_range)),
        RECORD_SCHEMA,
    )


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read all records from all packages, indexed or not. Return no rows if the directory has no packages.

    Index offsets are used to split WARC members into ranges of about ``range_bytes`` for parallel reads. An
    unindexed or ZIP-deflated member is not splittable and is streamed by a single task.
    """
    members = list_members(spark, input_dir)
    member_keys = ["package", "name"]
    warcs = _filter_warc_members(members).selectExpr(
        *member_keys, "method", "start", "start + length AS end"
    )
    splits = read_index(members).groupBy(
        *member_keys, "method", F.floor(F.col("start") / range_bytes).alias("stretch")
    )
    starts = warcs.unionByName(
        splits.agg(F.min("start").alias("start")).drop("stretch"),
        allowMissingColumns=True,
    )
    member_window = Window.partitionBy(*member_keys)
    end = F.coalesce(
        F.lead("start").over(member_window.orderBy("start")),
        F.max("end").over(member_window),
    )
    ranges = starts.withColumn("length", end - F.col("start")).where("length > 0")
    total_bytes = warcs.selectExpr("sum(end - start)").first()[0] or 0
    return read_ranges(_repartition_ranges(ranges, total_bytes / range_bytes))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record and add its page ID as ``original_page_id``.

    These are null if the referenced record is not in ``records``. Materialize ``records`` first, since it is
    scanned several times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("original_page_id")
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    referenced_ids = broadcast_if_small(
        materialize(revisits.select("refers_to").distinct(), "revisited")
    )
    candidates = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        *columns,
    )
    originals = materialize(
        candidates.join(referenced_ids, "refers_to").dropDuplicates(["refers_to"]),
        "originals",
    )
    resolved = lookup_join(
        revisits, originals, ["refers_to"], "left", spread_by=["record_id"]
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _write_package(
    output_dir: str,
    name: str,
    rows: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write rows until the WARC reaches ``package_bytes`` or the input is exhausted, and return the record count."""
    fs, path = FileSystem.from_uri(output_dir)
    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
    index_lines, size, checksum = [], 0, sha256()
    sink = fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES)
    with sink, zipfile.ZipFile(sink, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
            for row in rows:
                uri = encode_target_uri(row["url"])
                record = build_page_record(
                    row["page_id"], uri, row["payload"], row["original_id"], captured_at
                )
                compressed = gzip.compress(record, compresslevel=4, mtime=0)
                index_lines.append(
                    format_index_line(
                        uri, captured_at, _WARC_NAME, size, len(compressed)
                    )
                )
                checksum.update(compressed)
                size += member.write(compressed)
                if size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo("indexes/index.cdxj"), index)
        resources = [
            {
                "name": member_path.rpartition("/")[2],
                "path": member_path,
                "bytes": length,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for member_path, length, digest in zip(
                package.namelist(), (size, len(index)), (checksum, sha256(index))
            )
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    fs.move(temp_path, f"{path}/{name}")
    return len(index_lines)


def _filter_warc_members(members: DataFrame) -> DataFrame:
    return members.where(F.col("name").rlike(r"\.warc(\.gz)?$"))


def _repartition_ranges(ranges: DataFrame, num_tasks: float) -> DataFrame:
    """Repartition by estimated read cost, which Spark cannot infer from the small rows that describe the ranges."""
    return ranges.repartition(
        max(ceil(num_tasks), ranges.sparkSession.sparkContext.defaultParallelism),
        "package",
        "start",
    )


def _map_package_reads(
    requests: DataFrame,
    read_fn: Callable[[pa.NativeFile, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``read_fn`` with each row and its open ``package`` file, emitting the results in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            fs, path = FileSystem.from_uri(request["package"])
            try:
                with fs.open_input_file(path) as file:
                    yield from read_fn(file, request)
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ArchiveError(f"{request['package']}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in read_rows(batches):
            rows.append(row)
            estimated_bytes += 1000 + len(row.get("payload", b""))
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests.mapInArrow(read_partition, schema)


def _open_range(file: pa.NativeFile, byte_range: dict) -> BinaryIO:
    stream = file.get_stream(byte_range["start"], byte_range["length"])
    if byte_range["method"] == DEFLATED:
        stream = _InflatingReader(stream)
    elif byte_range["method"] != STORED:
        raise ArchiveError(
            f"{byte_range['name']} uses ZIP method {byte_range['method']}"
        )
    buffered = io.BufferedReader(stream, _BUFFER_BYTES)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if byte_range["name"].endswith(".gz")
        else buffered
    )


class _InflatingReader(io.RawIOBase):
    """A streaming reader that decompresses a deflated ZIP member."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _BUFFER_BYTES
            )
            if (
                not (data := self._inflater.decompress(compressed, len(buffer)))
                and not compressed
            ):
                raise EOFError("A deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
