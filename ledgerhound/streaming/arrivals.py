"""Streaming sources: incoming Parquet files, CSV files in a watched directory, and archive replays."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerhound.operators.broadcasts import broadcast_if_small
from ledgerhound.schema import FILE_ID
from ledgerhound.sources import storage
from ledgerhound.sources.folder_files import LISTING, describe_files, list_files

# By default Spark skips files that are a week older than the newest one. Late files must still be processed.
_MAX_FILE_AGE = "36500d"

MICRO_BATCH_BYTES = 64 << 30

# Rate limits for a watched directory's backlog: journal files per micro-batch, and input files per journal file.
_ENTRIES_AT_ONCE, _FILES_PER_ENTRY = 10, 10_000


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file or landing directory, reading at most ``max_bytes`` per micro-batch.

    If ``max_bytes`` is None, each micro-batch reads all available files.
    """
    parent_dir, _, name = storage.escape_glob(path.rstrip("/")).rpartition("/")
    # The file stream source treats a plain path as a directory, but a glob pattern can match a single file.
    pattern = (
        f"{parent_dir or '.'}/{{{name}}}"
        if storage.is_file(spark, path)
        else storage.escape_glob(path)
    )
    rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(pattern)
    )


class WatchedFolder:
    """Streams metadata for the files that land directly in a directory, which is created if missing.

    ``poll`` records each new file once in a Parquet journal, and the stream reads that journal. A file name that
    reappears with a later modification time counts as a new file. Producers must move fully written files in.
    """

    def __init__(self, spark: SparkSession, folder: str, journal_dir: str) -> None:
        self.spark = spark
        self.folder = folder
        self.journal_dir = journal_dir
        self._present: set[tuple[str, int]] = set()
        for path in folder, journal_dir:
            storage.make_folder(spark, path)

    def poll(self) -> None:
        """Record the files added since the last poll, skipping any that a previous run already journaled."""
        files = list_files(self.spark, self.folder)
        if new_files := [
            file
            for file in files
            if (file.base_name, file.mtime_ns) not in self._present
        ]:
            metadata = describe_files(self.spark, self.folder, new_files)
            journal = self.spark.read.schema(LISTING).parquet(
                storage.escape_glob(self.journal_dir)
            )
            new_records = metadata.join(
                journal.join(broadcast_if_small(metadata), FILE_ID, "semi"),
                FILE_ID,
                "anti",
            )
            writer = new_records.hint("rebalance").write.option(
                "maxRecordsPerFile", _FILES_PER_ENTRY
            )
            writer.mode("append").parquet(self.journal_dir)
        self._present = {(file.base_name, file.mtime_ns) for file in files}

    def stream(self) -> DataFrame:
        """Return the journal as a stream of file metadata for ``parse_files``."""
        reader = self.spark.readStream.schema(LISTING).options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=_ENTRIES_AT_ONCE
        )
        return reader.parquet(storage.escape_glob(self.journal_dir))


def replay(archive: DataFrame, landing_dir: str, deliveries: int) -> DataFrame:
    """Write an archived table to a new landing directory and stream it in about ``deliveries`` micro-batches."""
    spark = archive.sparkSession
    archive.write.option(
        "maxRecordsPerFile", math.ceil(archive.count() / deliveries)
    ).parquet(landing_dir)
    files_per_batch = math.ceil(
        len(storage.matching(spark, landing_dir, "part-*")) / deliveries
    )
    reader = spark.readStream.schema(archive.schema).options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=max(1, files_per_batch)
    )
    return reader.parquet(storage.escape_glob(landing_dir))
