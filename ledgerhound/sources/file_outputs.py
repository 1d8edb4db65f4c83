"""Write one CSV output with a header per input file, for any number of files.

Spark's built-in writer uses one header for all files, generates their names, and commits a partitioned write by
moving folders sequentially in a single process. Here each output takes its name and header from its input, and
tasks commit their own part files. Part names are deterministic, so a retried task or a replayed micro-batch
overwrites its own parts. Each overwritten part is backed up under ``_replaced``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.skew import MAX_TASK_ROWS, get_int_setting
from ledgerhound.schema import FILE_ID, ROW_NO
from ledgerhound.session import materialize
from ledgerhound.sources import storage

# File name limit on common file systems. A UTF-8 character takes at most four bytes.
_MAX_NAME_BYTES = 255


class FileOutputs:
    """CSV outputs at ``<folder>/<file_id>/<output_name>``. Each part has a header and up to ``MAX_TASK_ROWS`` rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        storage.make_folder(spark, folder)
        self.files = storage.get_arrow_filesystem(spark, folder)

    def write(self, outputs_df: DataFrame, lines: DataFrame) -> DataFrame:
        """Write the outputs, and return the ``file_id`` and the relative path of each ``part``.

        ``outputs_df`` has one row per ``file_id``, with its ``output_name``, its ``header`` and its input's
        ``data_rows``. ``lines`` has ``file_id``, ``row_no`` and ``line``, and is written in row order.
        """
        fs = self.files
        rows_per_part = get_int_setting(lines, MAX_TASK_ROWS)

        def get_part_no(row_no_column: str) -> Column:
            return F.call_function(
                "div",
                F.greatest(F.col(row_no_column) - 1, F.lit(0)),
                F.lit(rows_per_part),
            )

        def iter_part_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple[int, str], pa.Buffer]]:
            """Yield concatenated lines keyed by part. Only header rows have a ``part``, so they mark the boundaries."""
            part_key = None
            for batch in batches:
                offsets = sorted(
                    {0, *pc.indices_nonzero(batch["part"].is_valid()).to_pylist()}
                )
                chunks = pc.binary_join(
                    pa.ListArray.from_arrays([*offsets, len(batch)], batch["line"]), ""
                )
                for offset, chunk in zip(offsets, chunks):
                    if batch["part"][offset].is_valid:
                        part_key = (
                            batch[FILE_ID][offset].as_py(),
                            batch["part"][offset].as_py(),
                        )
                    yield part_key, chunk.as_buffer()

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            committed_parts = []
            for (file_id, part_path), chunks in groupby(
                iter_part_chunks(batches), key=itemgetter(0)
            ):
                folder = part_path.rpartition("/")[0]
                attempt_id = uuid.uuid4().hex
                temp_path = f"{folder}/.draft-{attempt_id}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path) as stream:
                    stream.writelines(chunk for _, chunk in chunks)
                if fs.get_file_info(part_path).is_file:
                    fs.create_dir(f"_replaced/{attempt_id}/{folder}")
                    fs.copy_file(part_path, f"_replaced/{attempt_id}/{part_path}")
                fs.move(temp_path, part_path)
                committed_parts.append({FILE_ID: file_id, "part": part_path})
            if committed_parts:
                yield pa.RecordBatch.from_pylist(committed_parts)

        parts_df = outputs_df.withColumn(
            "part_no", F.explode(F.sequence(F.lit(0), get_part_no("data_rows")))
        )
        headers_df = parts_df.select(
            FILE_ID,
            "part_no",
            _part_path().alias("part"),
            F.col("header").alias("line"),
        )
        all_lines_df = headers_df.unionByName(
            lines.withColumn("part_no", get_part_no(ROW_NO)), allowMissingColumns=True
        )
        return materialize(
            _repartition_by_keys(all_lines_df, FILE_ID, "part_no")
            .sortWithinPartitions(FILE_ID, "part_no", ROW_NO)
            .select(FILE_ID, "part", F.concat("line", F.lit("\n")).alias("line"))
            .mapInArrow(write_parts, f"{FILE_ID} long, part string")
        )

    def read(self, parts_df: DataFrame) -> DataFrame:
        """Read the parts returned by ``write`` into ``file_id`` and ``line`` columns, skipping headers."""
        fs = self.files

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_id, part_path in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                with fs.open_input_stream(part_path) as stream:
                    lines = pc.split_pattern(
                        pa.array([stream.read()]), b"\n"
                    ).flatten()[1:-1]
                yield pa.record_batch(
                    {FILE_ID: pa.repeat(file_id, len(lines)), "line": lines}
                )

        lines_df = _repartition_by_keys(
            parts_df.select(FILE_ID, "part"), "part"
        ).mapInArrow(read_parts, f"{FILE_ID} long, line binary")
        return lines_df.withColumn("line", F.col("line").cast("string"))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, since file I/O rather than shuffle size dominates."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _part_path() -> Column:
    """Build a part's relative path, replacing illegal NUL bytes and splitting overlong names into nested folders."""
    name = F.translate("output_name", "\0", "\N{REPLACEMENT CHARACTER}")
    nested_name = F.regexp_replace(
        name, f"(?s)(.{{{_MAX_NAME_BYTES // 4 - 4}}})(?=.{{4}})", "$1/"
    )
    safe_name = F.when(F.octet_length(name) > _MAX_NAME_BYTES, nested_name).otherwise(
        name
    )
    return F.format_string("%d/%s/part-%08d.csv", FILE_ID, safe_name, "part_no")
