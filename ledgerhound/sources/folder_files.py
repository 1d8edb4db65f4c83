"""List and read the files in a file system folder.

Spark's built-in readers skip names starting with "_" or ".", and cannot distinguish an empty file from a missing
one. Every incoming file needs a status, so files are listed and read in blocks using Arrow's file system API.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhound.schema import FILE_ID, ROW_NO
from ledgerhound.sources import storage
from ledgerhound.sources.file_order import (
    BLOCK_START,
    COUNTER,
    add_position_across_blocks,
)

LISTING = (
    StructType()
    .add(FILE_ID, "long")
    .add("path", "string")
    .add("arrived_at", "timestamp_ntz")
    .add("location", StructType().add("folder", "string").add("size", "long"))
)

_LINE_END_SEARCH_BYTES = 1 << 16


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the files in ``folder`` non-recursively, including hidden and empty files."""
    return [
        entry
        for entry in storage.get_arrow_filesystem(spark, folder).get_file_info(
            FileSelector("")
        )
        if entry.is_file
    ]


def describe_files(
    spark: SparkSession, folder: str, files: Iterable[FileInfo]
) -> DataFrame:
    """Return one ``LISTING`` row per file, including the ``location`` that ``parse_files`` reads from."""
    entries = [
        {"path": file.base_name, "micros": file.mtime_ns // 1000, "size": file.size}
        for file in files
    ]
    schema = pa.schema({"path": pa.string(), "micros": pa.int64(), "size": pa.int64()})
    return spark.createDataFrame(pa.Table.from_pylist(entries, schema)).select(
        F.xxhash64("path", "micros").bitwiseAND(2**63 - 1).alias(FILE_ID),
        "path",
        F.timestamp_micros("micros").cast("timestamp_ntz").alias("arrived_at"),
        F.struct(F.lit(storage.arrow_uri(spark, folder)).alias("folder"), "size").alias(
            "location"
        ),
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read non-empty lines as ``file_id``, 0-based ``row_no`` and ``line``. A missing file yields a null line."""
    spark = files_df.sparkSession
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def read_block_lines(file: pa.NativeFile, block_start: int) -> pa.Array:
        def find_next_line_start(offset: int) -> int:
            while 0 < offset < file.size():
                chunk = file.read_at(_LINE_END_SEARCH_BYTES, offset - 1)
                if b"\n" in chunk:
                    return offset + chunk.index(b"\n")
                offset += _LINE_END_SEARCH_BYTES
            return min(offset, file.size())

        start_offset = find_next_line_start(block_start)
        end_offset = find_next_line_start(block_start + block_bytes)
        text = file.read_at(end_offset - start_offset, start_offset).removeprefix(
            b"" if block_start else "\N{BYTE ORDER MARK}".encode()
        )
        lines = pc.split_pattern(
            pa.array([text.replace(b"\r\n", b"\n")]), b"\n"
        ).flatten()
        return lines.filter(pc.not_equal(lines, b""))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for file_id, folder, file_name, block_start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if folder not in fs_cache:
                fs_cache[folder] = FileSystem.from_uri(folder)
            fs, root = fs_cache[folder]
            try:
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    lines = read_block_lines(file, block_start)
            except FileNotFoundError:
                lines = pa.nulls(1, pa.binary())
            position_arrays = (
                np.full(len(lines), file_id),
                np.full(len(lines), block_start),
                np.arange(len(lines)),
            )
            yield pa.record_batch(
                [*position_arrays, lines], [FILE_ID, BLOCK_START, COUNTER, "line"]
            )

    block_starts = F.sequence(
        F.lit(0), F.greatest(F.col("location.size") - 1, F.lit(0)), F.lit(block_bytes)
    )
    lines_df = (
        files_df.select(
            FILE_ID,
            "location.folder",
            "path",
            F.explode(block_starts).alias(BLOCK_START),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), FILE_ID, BLOCK_START
        )
        .mapInArrow(
            read_blocks,
            f"{FILE_ID} long, {BLOCK_START} long, {COUNTER} long, line binary",
        )
        .withColumn("line", F.col("line").cast("string"))
    )
    return add_position_across_blocks(
        lines_df, ROW_NO, files=[FILE_ID], within=[FILE_ID]
    )
