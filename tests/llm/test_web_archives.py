"""Web archive tests using round trips and the standard library's ZIP reader. All pages are synthetic."""

import gzip
import io
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from readerpulse.llm import queries, query_sql
from readerpulse.llm.warc import format_index_line, build_page_record, parse_records
from readerpulse.llm.web_archives import (
    list_members,
    read_archives,
    read_index,
    read_ranges,
    resolve_revisits,
    write_archives,
)
from readerpulse.llm.zip_directory import ArchiveError, iter_zip_members
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

CAPTURED_AT = datetime(2024, 2, 5)
PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (0, None, "é" * 500),
    (2, "http://a.example/a b\r\nWARC-Type: forged", "x" * 999),
    (3, "", "x" * 999),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", ""),
    (-6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (7, "http://a.example/7", "long " * 2_000_000),
]


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)


def test_archived_pages_matches_reference_sql_on_edge_cases(
    spark, tmp_path, no_broadcast
):
    pages(spark, PAGES).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        run_sql(query_sql.ARCHIVED_PAGES_SQL, str(tmp_path)),
    )


def test_payloads_round_trip_with_small_packages_small_ranges_duplicates_and_column_collisions(
    spark, tmp_path
):
    rows = [*PAGES, *PAGES[:2], (None, "u", "é" * 500)]
    rows += [(n, f"http://b.example/{n}", f"page {n}") for n in range(10, 99)]
    input_df = pages(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("payload", "key", "last")}
    )
    written = to_sorted_tuples(
        write_archives(input_df, str(tmp_path), CAPTURED_AT, package_bytes=5000)
    )
    assert len(written) > 4 and sum(record_count for _, record_count in written) == len(
        rows
    )
    assert all(zipfile.ZipFile(package).testzip() is None for package, _ in written)

    records = resolve_revisits(read_archives(spark, str(tmp_path), range_bytes=1000))
    assert to_sorted_tuples(records, "page_id", "payload") == to_sorted_tuples(
        input_df.selectExpr("page_id", "binary(nvl(html, '')) AS html")
    )
    index_entries = read_index(list_members(spark, str(tmp_path))).where(
        "url = 'http://b.example/42'"
    )
    assert to_sorted_tuples(
        read_ranges(index_entries), "page_id", "date", "payload"
    ) == [(42, "2024-02-05T00:00:00Z", b"page 42")]
    with pytest.raises(FileExistsError):
        write_archives(input_df, str(tmp_path), CAPTURED_AT)


def test_empty_input_produces_no_packages_or_records(spark, tmp_path):
    assert (
        to_sorted_tuples(write_archives(pages(spark, []), str(tmp_path), CAPTURED_AT))
        == []
    )
    assert to_sorted_tuples(read_archives(spark, str(tmp_path))) == []


def test_reads_all_records_from_deflated_or_partially_indexed_third_party_packages(
    spark, tmp_path
):
    records = [
        build_page_record(n, f"http://c.example/{n}", b"%d" % n, None, CAPTURED_AT)
        for n in range(6)
    ]
    index = format_index_line(
        "http://c.example/1",
        CAPTURED_AT,
        "plain.warc",
        len(records[0]),
        len(records[1]),
    )
    with zipfile.ZipFile(tmp_path / "from elsewhere.zip", "w") as package:
        package.writestr("archive/plain.warc", b"".join(records[:3]))
        package.writestr(
            "archive/deflated.warc", b"".join(records[3:5]), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/unindexed.warc.gz", gzip.compress(records[5]))
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
    assert to_sorted_tuples(
        read_archives(spark, str(tmp_path), range_bytes=100), "payload"
    ) == [(b"%d" % n,) for n in range(6)]


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"first": b"a" * 50, "empty": b"", "ünï/code": b"PK\x05\x06" * 20}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"misleading comment" * 3
        for name, content in contents.items():
            package.writestr(name, content)
    data = bytearray(buffer.getvalue())
    assert (b"PK\x06\x06" in data) == zip64
    if zip64:
        end = len(data) - len(package.comment)
        data[end - 10 : end - 2] = b"\xff" * 8
    members = iter_zip_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start : member.start + member.length]
        for member in members
    } == contents


def test_corrupt_archive_raises_error_with_package_name(spark, tmp_path):
    # The record is deliberately truncated.
    with pytest.raises(ArchiveError, match="cut short"):
        list(
            parse_records(
                io.BytesIO(
                    build_page_record(1, "u", b"payload", None, CAPTURED_AT)[:-8]
                )
            )
        )
    (tmp_path / "broken.wacz").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(PythonException, match="broken.wacz"):
        read_archives(spark, str(tmp_path))
