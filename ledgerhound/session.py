"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FOLDER_LOCK = threading.Lock()
_SCRATCH_PROPERTY = "ledgerhound.scratchFolder"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen above this limit would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every transaction ID, so use RocksDB to keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("ledgerhound").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="ledgerhound-")
        folder = folder.rstrip("/")
        if checkpoint_dir is None or urlsplit(folder).path not in checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def delete_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete a checkpoint created by ``materialize`` in this run. It must not be read afterwards."""
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = storage.resolve(checkpointed_df.sparkSession, folder)
    fs.delete(hadoop_path, True)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that later reads benefit from column pruning.

    Iterative self-joins also need this instead of ``materialize``. A checkpoint inherits its plan's size estimate,
    which each iteration squares until planning stalls on the huge numbers; a table reports its actual size.
    The table is deleted when the enclosing ``scratch_space`` exits, or on application exit if there is none.
    """
    spark = rows.sparkSession
    scratch_folder = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    path = (
        f"{scratch_folder}/{uuid.uuid4().hex}"
        if scratch_folder
        else new_work_folder(spark, "table")
    )
    rows.write.parquet(path, compression="zstd")
    if not scratch_folder:
        fs, hadoop_path = storage.resolve(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized within this context in a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    folder = new_work_folder(spark, "scratch")
    previous_folder = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_folder)
        fs, hadoop_path = storage.resolve(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to produce one split per core. Use before expensive per-row work."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    input_bytes = (
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    return (
        rows.repartition(parallelism)
        if input_bytes < parallelism * min_split_bytes / 2
        else rows
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, cancelling pending ones on failure."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            for completed in as_completed(futures):
                completed.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
