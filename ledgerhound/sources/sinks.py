"""CSV sinks. Each output has a fixed name in the job's output directory, and a rerun replaces only that output.

Nothing is deleted. A rerun stages its data under ``_drafts``, so a failed write leaves the previous output in
place. The replaced output is backed up under ``_replaced/<run_id>``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerhound.functions.scalars import named
from ledgerhound.operators.skew import in_hot_group
from ledgerhound.session import map_concurrently, materialize
from ledgerhound.sources import storage

log = logging.getLogger(__name__)

# Use standard CSV quoting and preserve whitespace: names that differ only in padding are distinct.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def claim_output(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return an output's path, writing an ownership marker on first use so reruns never replace unrelated data."""
    path = f"{output_dir}/{name}"
    marker_path = f"{output_dir}/_outputs/{name}"
    if not storage.exists(spark, marker_path):
        if storage.exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this job; choose another output folder"
            )
        storage.write_text(spark, marker_path, "")
    return path


class _WriteAttempt:
    """A single write attempt, whose outputs are staged until they are published."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        run_id = f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}-{uuid.uuid4().hex}"
        self.spark = spark
        self.output_dir = output_dir
        self.drafts = f"{output_dir}/_drafts/{run_id}"
        self.replaced = f"{output_dir}/_replaced/{run_id}"

    def publish(self, name: str) -> None:
        path = f"{self.output_dir}/{name}"
        if storage.exists(self.spark, path):
            storage.move(self.spark, path, f"{self.replaced}/{name}")
            log.info("Kept the earlier %s in %s", name, self.replaced)
        storage.move(self.spark, f"{self.drafts}/{name}", path)

    def publish_groups(self, name: str) -> None:
        """Publish a partitioned output: move the whole directory if new, else replace only the staged partitions."""
        path, staging_dir, backup_dir = (
            f"{root}/{name}" for root in (self.output_dir, self.drafts, self.replaced)
        )
        if not storage.exists(self.spark, path):
            self.publish(name)
        elif replaced_count := storage.move_and_replace(
            self.spark, staging_dir, "output=*", path, backup_dir
        ):
            log.info(
                "Kept %d earlier outputs of %s in %s",
                replaced_count,
                name,
                self.replaced,
            )


@contextmanager
def new_output(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield an unused path to write to. If the block succeeds, its data ends up at ``<output_dir>/<name>``."""
    path = claim_output(spark, output_dir, name)
    if storage.exists(spark, path):
        attempt = _WriteAttempt(spark, output_dir)
        yield f"{attempt.drafts}/{name}"
        attempt.publish(name)
    else:
        yield path


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write CSV with a header, and arrays as JSON, to the directory ``<output_dir>/<name>.csv``; return its path."""
    path = f"{output_dir}/{name}.csv"
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized = df.withColumns(
        {column: F.to_json(named(column)) for column in array_columns}
    )
    with new_output(df.sparkSession, output_dir, f"{name}.csv") as target:
        serialized.write.options(**_CSV_OPTIONS).csv(target)
    log.info("Wrote %s", path)
    return path


def write_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Materialize a report, write it as CSV and return it."""
    materialized = materialize(report)
    write_csv(materialized, output_dir, name)
    return materialized


def write_reports(
    df: DataFrame,
    output_dir: str,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame]:
    """Run ``write_report`` concurrently for several reports built from the same DataFrame."""

    def write(name: str) -> DataFrame:
        return write_report(reports[name](df), output_dir, name)

    return dict(zip(reports, map_concurrently(df.sparkSession, write, reports)))


def write_csv_per_group(
    df: DataFrame, output_dir: str, name: str, key: str, groups: DataFrame | None = None
) -> str:
    """Write CSV with a header to ``<output_dir>/<name>/output=<key value>.csv``, replacing only the given groups.

    A small group is written as one file, while a hot key is salted across several tasks. A key in ``groups`` with
    no rows gets a header-only file. ``df`` is scanned more than once, so materialize it first if it is
    expensive to compute.
    """
    spark = df.sparkSession
    path = claim_output(spark, output_dir, name)
    is_hot = in_hot_group(df, [key])
    salt = F.lit(0) if is_hot is None else F.when(is_hot, F.spark_partition_id())
    output = F.concat(F.col(key).cast("string"), F.lit(".csv")).alias("output")

    def write_partitions(output_df: DataFrame, header: bool) -> None:
        attempt = _WriteAttempt(spark, output_dir)
        output_df.write.partitionBy("output").options(**_CSV_OPTIONS).option(
            "header", header
        ).csv(f"{attempt.drafts}/{name}")
        attempt.publish_groups(name)

    write_partitions(
        df.select("*", output, salt.alias("_salt"))
        .hint("rebalance", "output", "_salt")
        .drop("_salt"),
        True,
    )
    if groups is not None:
        empty_groups = (
            groups.select(key).distinct().join(df.select(key).distinct(), key, "anti")
        )
        write_partitions(
            empty_groups.select(output).select(
                "*", *[F.lit(c).alias(c) for c in df.columns]
            ),
            False,
        )
    log.info("Wrote one output per %s under %s", key, path)
    return path
