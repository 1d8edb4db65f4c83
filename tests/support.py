"""Helpers for comparing results."""

from __future__ import annotations

import csv
import io
import json
import math
import os
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def data_folder(name: str) -> str:
    """Return the path of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows "read" from files and "shuffled" within the context.

    The yielded counter is populated on exit from an event log written to `folder`, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(
        json.loads, (folder / "events").read_text(encoding="utf-8").splitlines()
    ):
        if event["Event"] == "SparkListenerStageCompleted":
            stage = event["Stage Info"]
            metrics = {
                metric.get("Name"): metric.get("Value")
                for metric in stage["Accumulables"]
            }
            totals["shuffled"] += metrics.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )
            if any(rdd_info["Name"] == "FileScanRDD" for rdd_info in stage["RDD Info"]):
                totals["read"] += metrics.get("internal.metrics.input.recordsRead", 0)


@contextmanager
def losing_map_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by removing each new shuffle's first map output once; yield the affected shuffle IDs."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    affected_ids = set()
    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def remove_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    if status.get().numAvailableMapOutputs():
                        status.get().removeMapOutput(0, shuffle_server_id)
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()


def read_csv_output(folder: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files in an output directory. Each file must have a header."""
    parts = sorted(folder.glob("part-*"))
    assert parts, f"{folder} holds no output"
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return (
            list(zip(result.columns, map(_spark_type, map(str, result.types)))),
            result.fetchall(),
        )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, with a float tolerance of 1e-9."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n{actual_row} instead of\n{expected_row}"


def _spark_type(name: str) -> str:
    return (
        f"array<{_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES[name]
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    inexact_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, (float, list))
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=inexact_indices.__contains__
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
