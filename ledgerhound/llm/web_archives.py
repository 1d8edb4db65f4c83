"""Read and write ZIP web archives in the WACZ layout: WARC members under archive/, CDXJ under indexes/.

Packages are read without extraction. One task per package reads its central directory and indexes to find record
offsets. The WARC members are split into byte ranges at those offsets, and the ranges are distributed across the
cluster, so a large package is read in parallel. Tasks access the files through Arrow file systems.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhound.llm.batches import CHUNK_BYTES, chunk_slices
from ledgerhound.llm.text import limit_arrow_batch_size, null_to_empty
from ledgerhound.llm.warc_records import build_capture_record, read_records
from ledgerhound.llm.zip_directory import STORED, Member, list_members, open_range
from ledgerhound.operators.joins import lookup_join
from ledgerhound.session import materialize_as_table
from ledgerhound.sources import storage

_WARC_MEMBER = re.compile(r".*\.warc(\.gz)?")
_INDEX_MEMBER = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_DATA_FILE = "data.warc.gz"

_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "method": pa.int32(),
        "start": pa.int64(),
        "size": pa.int64(),
    }
)

# Maps output columns to WARC header fields. The last field is an extension specific to this library.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["package", *_FIELDS], pa.string()) | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits. Each partition is committed atomically as one package, so task
    retries are safe. Raises FileExistsError if the directory is not empty.

    Null html becomes an empty payload, and payloads are never truncated. A null URL becomes ``about:blank``, and
    control characters and spaces in URLs are percent-encoded. Null ids sort last, and exact duplicates of a
    response row are also written as responses. Other columns are ignored, and empty input creates an empty directory.
    """
    spark = pages.sparkSession
    if storage.matching(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    storage.make_folder(spark, path)
    payload = null_to_empty("html").cast("binary")
    hashed_pages = limit_arrow_batch_size(pages).select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "url")
    digest_counts = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
    )
    originals = materialize_as_table(digest_counts.where("copies > 1").drop("copies"))
    captures = lookup_join(hashed_pages, originals, ["digest"]).withColumn(
        "original", F.nullif("original", sort_key)
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    counts = captures.mapInArrow(
        partial(
            _write_package, storage.get_arrow_filesystem(spark, path), capture_time
        ),
        "records long",
    )
    return counts.agg(F.zeroifnull(F.sum("records"))).collect()[0][0]


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Read all WARC records from the .zip and .wacz packages in a directory, including unindexed records.

    The columns are ``package``, ``record_id``, ``record_type``, ``url``, ``captured_at``, ``declared_digest``,
    ``refers_to_record``, ``page_id`` and ``payload``; missing header fields are null. Unindexed and ZIP-compressed
    members are not splittable. A corrupt package fails the job with an error that names the package.
    """
    filesystem = storage.get_arrow_filesystem(spark, path)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{zip,wacz}")
        .load(storage.escape_glob(path))
    )
    ranges = materialize_as_table(
        listing.select(F.substring_index("path", "/", -1).alias("package")).mapInArrow(
            partial(_plan_ranges, filesystem, range_bytes),
            from_arrow_schema(_RANGE_SCHEMA),
        )
    )
    num_ranges, total_bytes = ranges.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).collect()[0]
    num_partitions = max(
        1,
        min(
            num_ranges,
            max(total_bytes // range_bytes, spark.sparkContext.defaultParallelism),
        ),
    )
    return (
        ranges.repartitionByRange(num_partitions, "package", "start")
        .mapInArrow(
            partial(_read_ranges, filesystem), from_arrow_schema(_RECORD_SCHEMA)
        )
        .withColumns(
            {
                "captured_at": F.try_to_timestamp("captured_at"),
                "page_id": F.col("page_id").try_cast("long"),
            }
        )
    )


def summarize_captures(records: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Sizes and
    SHA-256 digests are computed from the payloads as read. A revisit inherits them from the response it references,
    and ``refers_to`` is that response's page id; all three are null if the response is missing from ``records``.
    """
    is_response = F.col("record_type") == "response"
    is_revisit = F.col("record_type") == "revisit"
    stats = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    captures = materialize_as_table(
        records.where(is_response | is_revisit).select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_record",
            F.when(is_response, stats).alias("measured"),
        )
    )
    referenced_ids = (
        captures.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    responses = materialize_as_table(
        captures.where(is_response)
        .join(referenced_ids, "record_id", "semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", "measured")).alias("response"))
    )
    resolved_stats = F.coalesce("measured", "response.measured")
    return lookup_join(captures, responses, ["refers_to_record"]).select(
        "page_id",
        resolved_stats["bytes"].alias("payload_bytes"),
        resolved_stats["digest"].alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def _write_package(
    files: FileSystem, moment: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in chunk_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    final_path = f"part-{TaskContext.get().partitionId():06}.zip"
    tmp_path = f"_{uuid.uuid4().hex}.draft"
    date = moment.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = moment.strftime("%Y%m%d%H%M%S")
    index_lines, offset = [], 0
    with files.open_output_stream(
        tmp_path, buffer_size=CHUNK_BYTES
    ) as output, zipfile.ZipFile(output, "w") as package:
        with package.open(f"archive/{_DATA_FILE}", "w", force_zip64=True) as member:
            for page in chain([first_page], pages):
                record = gzip.compress(
                    _page_to_record(page, date), compresslevel=1, mtime=0
                )
                member.write(record)
                url = _escape_header_url(page["url"])
                entry = {
                    "url": url,
                    "filename": _DATA_FILE,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_index_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += len(record)
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
        )
    files.move(tmp_path, final_path)
    yield pa.record_batch({"records": [len(index_lines)]})


def _page_to_record(page: dict, date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        record_key = f"{row['url']} {row['page_id']} {page['digest']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"

    fields = {
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original := page["original"]:
        fields |= {
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return build_capture_record(
        fields, len(page["payload"]), None if original else page["payload"]
    )


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _index_key(url: str) -> str:
    """Return the SURT-style index sort key: the lowercase URL with its scheme removed and host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


@contextmanager
def _open_package(files: FileSystem, name: str) -> Iterator[pa.NativeFile]:
    with files.open_input_file(name) as file:
        try:
            yield file
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"Cannot read {name}: {error}") from error


def _open_member(file: pa.NativeFile, member: Member) -> BinaryIO:
    stream = open_range(file, member.start, member.size, member.method)
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
        if member.name.endswith(".gz")
        else stream
    )


def _plan_ranges(
    files: FileSystem, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for package in (name for batch in batches for name in batch["package"].to_pylist()):
        with _open_package(files, package) as file:
            members = list(list_members(file))
            splits_by_file = _find_split_offsets(file, members, range_bytes)
        rows = []
        for member in members:
            if _WARC_MEMBER.fullmatch(member.name):
                splits = (
                    splits_by_file.get(member.name.removeprefix("archive/"), {})
                    if member.method == STORED
                    else {}
                )
                bounds = sorted(
                    {
                        0,
                        member.size,
                        *(
                            offset
                            for offset in splits.values()
                            if 0 < offset < member.size
                        ),
                    }
                )
                base_row = {
                    "package": package,
                    "member": member.name,
                    "method": member.method,
                }
                rows += [
                    base_row | {"start": member.start + pos, "size": end - pos}
                    for pos, end in pairwise(bounds)
                ]
        yield pa.RecordBatch.from_pylist(rows, _RANGE_SCHEMA)


def _find_split_offsets(
    file: pa.NativeFile, members: list[Member], range_bytes: int
) -> dict[str, dict[int, int]]:
    """Return the lowest indexed record offset in each ``range_bytes``-sized bucket of each WARC file."""
    splits_by_file: dict[str, dict[int, int]] = {}
    for index in (member for member in members if _INDEX_MEMBER.fullmatch(member.name)):
        for line in _open_member(file, index):
            fields = line.split(b" ", 2)[-1]
            entry = json.loads(fields) if fields.startswith(b"{") else {}
            if "filename" in entry and "offset" in entry:
                splits = splits_by_file.setdefault(entry["filename"], {})
                offset = int(entry["offset"])
                splits[offset // range_bytes] = min(
                    offset, splits.get(offset // range_bytes, offset)
                )
    return splits_by_file


def _read_ranges(
    files: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_package(files, split["package"]) as file:
            stream = _open_member(
                file,
                Member(split["member"], split["method"], split["start"], split["size"]),
            )
            for fields, payload in read_records(stream):
                header_values = {
                    column: fields.get(name) for column, name in _FIELDS.items()
                }
                rows.append(
                    header_values | {"package": split["package"], "payload": payload}
                )
                buffered_bytes += len(payload) + sum(map(len, fields.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
