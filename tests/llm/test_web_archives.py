"""Tests for reading and writing web archives. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.warc_records import read_records
from ledgerhound.llm.web_archives import (
    read_archives,
    summarize_captures,
    write_archives,
)
from ledgerhound.llm.zip_directory import list_members, open_range
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_tables
from tests.support import assert_matches_sql, assert_same_rows

COLUMNS = "page_id long, url string, html string"


def record(block: bytes, headers: str = "WARC-Type: resource") -> bytes:
    return (
        f"WARC/1.0\r\n{headers}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_lists_members_of_zip_and_zip64_archives(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"PK\x05\x06" * 50,
        "é/empty": b"",
        "deflated": generate_text(0, 500_000).encode(),
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = (
            b"a comment with PK\x05\x06 and then more than the size of a record"
        )
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 100)
    file = pa.BufferReader(buffer.getvalue())
    actual = {
        entry.name: open_range(file, entry.start, entry.size, entry.method).read()
        for entry in list_members(file)
    }
    assert actual == contents


@pytest.mark.usefixtures("as_if_large")
def test_archived_pages_matches_sql_with_skewed_payloads(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 20,
    ] * 2 + [generate_text(1, 50)] * 60
    pages_df = documents(
        spark,
        [(-n, f"http://example.com/{n % 7}", text) for n, text in enumerate(payloads)],
        COLUMNS,
    )
    data_dir = write_tables(tmp_path, pages=pages_df)
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )


def test_archive_is_splittable_and_readable_by_standard_tools(spark, tmp_path):
    pages = [(n, f"http://example.com/{n}", generate_text(n, 100)) for n in range(200)]
    folder = tmp_path / "odd [name] %20"
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    assert (
        write_archives(
            documents(spark, pages, COLUMNS).coalesce(1),
            str(folder),
            captured_at=captured_at,
        )
        == 200
    )
    records_df = read_archives(spark, str(folder), range_bytes=5000)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 4
    actual_df = records_df.selectExpr(
        "page_id", "url", "string(payload)", "unix_seconds(captured_at)"
    )
    assert_same_rows(
        actual_df, [(*page, int(captured_at.timestamp())) for page in pages]
    )

    (path,) = folder.iterdir()
    with zipfile.ZipFile(path) as archive:
        data = archive.read("archive/data.warc.gz")
        index = archive.read("indexes/index.cdxj").splitlines()
    entry = json.loads(index[-1].split(b" ", 2)[2])
    assert (
        gzip.decompress(data[entry["offset"] :][: entry["length"]])
        .decode()
        .endswith(f"{pages[99][2]}\r\n\r\n")
    )
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, pages, COLUMNS), str(folder))


def test_handles_null_ids_duplicate_rows_and_unsafe_urls(spark, tmp_path):
    text = "x" * 100
    pages = [
        (5, None, text),
        (5, None, text),
        (None, "http://a/ b\r\nWARC-Type: forged", text),
    ]
    write_archives(documents(spark, pages, COLUMNS), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    assert {row.url for row in records_df.collect()} == {
        "about:blank",
        "http://a/%20b%0D%0AWARC-Type:%20forged",
    }
    expected = [
        (5, 100, "response", None),
        (5, 100, "response", None),
        (None, 100, "revisit", 5),
    ]
    assert_same_rows(summarize_captures(records_df).drop("payload_digest"), expected)


def test_reads_unindexed_records(spark, tmp_path):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nch\r\n3;x\r\nunk\r\n0\r\n\r\n"
    first = record(b"unlisted")
    second = record(chunked, "WARC-Type: response\r\nContent-Type: application/http")
    entry = json.dumps({"filename": "plain.warc", "offset": str(len(first))})
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as archive:
        archive.writestr("archive/plain.warc", first + second)
        archive.writestr(
            "archive/squeezed.warc.gz",
            gzip.compress(record(b"deflated")),
            zipfile.ZIP_DEFLATED,
        )
        archive.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\nkey 2020 {entry}\n".encode()),
        )
    payloads_df = read_archives(spark, str(tmp_path), range_bytes=1).selectExpr(
        "string(payload)"
    )
    assert_same_rows(payloads_df, [("unlisted",), ("chunk",), ("deflated",)])


def test_corrupt_input_raises_error(spark, tmp_path):
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(io.BytesIO(record(b"0123456789")[:-8])))
    (tmp_path / "broken.zip").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(Exception, match="Cannot read broken.zip"):
        read_archives(spark, str(tmp_path))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(
            spark, write_tables(tmp_path, pages=documents(spark, [], COLUMNS))
        ).collect()
        == []
    )
