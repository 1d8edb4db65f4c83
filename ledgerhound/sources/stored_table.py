"""A versioned Parquet table that supports safe appends and upserts on any filesystem.

Each write goes to a new versioned subdirectory and is committed only by Spark's ``_SUCCESS`` marker, so an
interrupted write is invisible and nothing is ever modified or deleted in place. Rewriting a version
supersedes the previous attempt, which makes micro-batch replays idempotent. An upsert writes only
the changed rows, which are merged on read. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerhound.functions.scalars import named
from ledgerhound.operators.broadcasts import broadcast_if_small
from ledgerhound.operators.joins import build_range_filter, anti_join
from ledgerhound.session import materialize
from ledgerhound.sources import storage

# Write kinds. A "since<n>" write is a compaction of all appends from version n through its own version.
_SNAPSHOT = "snapshot"
_ADDITIONS = "additions"
_CHANGES = "changes"
_SINCE = "since"
_REMOVED = "_removed"
_FOLDER_NAME = re.compile(r"v(\d+)-\d+-([a-z]+)(\d*)")

# Versions are grouped into archive directories ("shelf<n>") so that reads need not list them all.
# The first archive directory is the table root.
_VERSIONS_PER_ARCHIVE_DIR = 256

# Parquet supports page skipping, so this is the number of rows read to look up one key in an indexed table.
_INDEXED_PAGE_ROWS = 2048


class _Write(NamedTuple):
    version: int
    covers_from: int
    kind: str
    pattern: str


class StoredTable:
    """A table at ``path``. It supports upserts if it has ``keys``, which must be non-null, and appends otherwise.

    ``fan_in`` limits read amplification. Once that many upserts have accumulated, the next one writes a full
    snapshot. Appends use tiered compaction: every ``fan_in`` writes in one tier are merged into one in the next.

    ``index`` names a long column determined by the keys. Rows are sorted by it to speed up ``read_matching``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: tuple[str, ...] = (),
        fan_in: int = 16,
        index: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fan_in = fan_in
        self.index = index

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 if the table does not exist yet."""
        writes = self._current_writes()
        return writes[-1].version + 1 if writes else 0

    def exists(self, before: int | None = None) -> bool:
        """Return whether any write is committed, considering only versions below ``before`` if given."""
        return bool(self._current_writes(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read(self._current_writes(before), F.lit(True))

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Read the rows matching the distinct ``index`` values of ``lookup_df``, using a range filter to skip pages."""
        index_values = lookup_df.select(self.index)
        candidates = self._read(
            self._current_writes(before), build_range_filter(index_values, self.index)
        )
        return candidates.join(broadcast_if_small(index_values), self.index, "semi")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's entire contents with ``df``."""
        self._write(df, _SNAPSHOT, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError(f"The table at {self.path} has keys; upsert into it")
        version, span = self.next_version() if version is None else version, 1
        while self.fan_in > 1 and (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        writes = self._current_writes(version) if span > 1 else []
        if writes_to_compact := [
            write for write in writes if write.version > version - span
        ]:
            compacted = self._read(writes_to_compact, F.lit(True)).unionByName(df)
            self._write(
                compacted, f"{_SINCE}{writes_to_compact[0].covers_from}", version
            )
        else:
            self._write(df, _ADDITIONS, version)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``removed``, which must not also be in ``df``."""
        if not self.keys:
            raise ValueError(f"The table at {self.path} has no keys; append to it")
        changes = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(
                *{*self.keys, self.index} - {None}, F.lit(True).alias(_REMOVED)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        prior_writes = self._current_writes(version)
        if not prior_writes:
            self.replace(df, version)
        elif len(prior_writes) > self.fan_in:
            self.replace(
                self._merged(self.read(version), [materialize(changes)]), version
            )
        else:
            self._write(changes, _CHANGES, version)

    def _read(self, writes: list[_Write], condition: Column) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"There is no table at {self.path}")
        base = self.spark.read.parquet(
            *[write.pattern for write in writes if write.kind != _CHANGES]
        )
        reader = self.spark.read.schema(
            StructType([*base.schema, StructField(_REMOVED, BooleanType())])
        )
        change_sets = [
            reader.parquet(write.pattern).filter(condition)
            for write in writes
            if write.kind == _CHANGES
        ]
        return self._merged(base.filter(condition), change_sets)

    def _merged(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        if not change_sets:
            return base
        sequenced = [
            changes.withColumn("_order", F.lit(order))
            for order, changes in enumerate(change_sets)
        ]
        latest = changes = reduce(DataFrame.unionByName, sequenced)
        columns = [named(name) for name in base.columns]
        if len(change_sets) > 1:
            latest_record = F.max_by(F.struct(*columns, _REMOVED), "_order")
            latest = (
                changes.groupBy(*self.keys)
                .agg(latest_record.alias("_newest"))
                .select("_newest.*")
            )
        unchanged = anti_join(base, changes, self.keys)
        return unchanged.select(*columns).unionByName(
            latest.filter(~F.col(_REMOVED)).select(*columns)
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        version = self.next_version() if version is None else version
        archive_dir = self._shelf(version // _VERSIONS_PER_ARCHIVE_DIR)
        prefix = f"v{version:010d}"
        attempt = len(storage.matching(self.spark, archive_dir, f"{prefix}-*"))
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "compression": "zstd",
        }
        if self.index:
            df = (
                df.sortWithinPartitions(self.index)
                if kind in (_ADDITIONS, _CHANGES)
                else df.sort(self.index)
            )
            options["parquet.page.row.count.limit"] = str(_INDEXED_PAGE_ROWS)
        df.write.options(**options).parquet(
            f"{archive_dir}/{prefix}-{attempt:04d}-{kind}"
        )

    def _shelf(self, archive_index: int) -> str:
        return f"{self.path}/shelf{archive_index:08d}" if archive_index else self.path

    def _current_writes(self, before: int | None = None) -> list[_Write]:
        """Return the writes that make up the table, oldest first, skipping those superseded by a later write."""
        if before is None:
            archive_dirs = storage.matching(
                self.spark, self.path, "shelf" + "[0-9]" * 8
            )
            before = (
                int(archive_dirs[-1][-8:]) + 1 if archive_dirs else 1
            ) * _VERSIONS_PER_ARCHIVE_DIR
        writes = []
        while before > 0:
            archive_index = (before - 1) // _VERSIONS_PER_ARCHIVE_DIR
            for write in reversed(self._finished_writes(archive_index)):
                if write.version < before:
                    writes.append(write)
                    before = write.covers_from
            before = min(before, archive_index * _VERSIONS_PER_ARCHIVE_DIR)
        return writes[::-1]

    def _finished_writes(self, archive_index: int) -> list[_Write]:
        """Return the committed writes in an archive directory, sorted by version and then by attempt."""
        writes = []
        for marker in storage.matching(
            self.spark, self._shelf(archive_index), "v*/_SUCCESS"
        ):
            write_dir = marker.removesuffix("/_SUCCESS")
            if name_match := _FOLDER_NAME.fullmatch(write_dir.rpartition("/")[2]):
                version, kind, start_version = name_match.groups()
                covers_from = 0 if kind == _SNAPSHOT else int(start_version or version)
                writes.append(
                    _Write(
                        int(version), covers_from, kind, storage.escape_glob(write_dir)
                    )
                )
        return writes
