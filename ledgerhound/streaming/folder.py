"""Streaming validation and scoring of incoming CSV files.

The jobs consume a stream with one row per file: either a ``WatchedFolder`` stream,
or a table of files with their text in a ``content`` column.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import prediction_file_name
from ledgerhound.models.preprocessing import MODEL_INPUTS, get_source_columns
from ledgerhound.models.scoring import Scorer, load_model, score_transactions
from ledgerhound.operators.features import SENDER_FEATURES
from ledgerhound.schema import (
    FILE_ID,
    PREDICTION,
    PROBABILITY,
    ROW_NO,
    TRANSACTION_COLUMNS,
)
from ledgerhound.session import materialize, run_concurrently
from ledgerhound.sources.csv_files import ACCEPTED, IGNORED, ParsedFiles, parse_files
from ledgerhound.sources.file_outputs import FileOutputs
from ledgerhound.sources.sinks import claim_output
from ledgerhound.streaming.arrivals import WatchedFolder
from ledgerhound.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Columns that scoring appends to a file's input columns.
ADDED_COLUMNS = (*SENDER_FEATURES, PROBABILITY, PREDICTION)

_COUNTS = ("rows_read", "rows_written", "predicted_frauds")


class FileAudit(StreamJob):
    """Writes one audit record per incoming file: ignored, rejected (with the reason) or accepted."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.required = get_source_columns(MODEL_INPUTS.columns)
        self.audit = self.table("audit")

    def handle(self, batch: DataFrame, version: int) -> None:
        self.record(self.parse(batch), version)

    def parse(self, files: DataFrame) -> ParsedFiles:
        """Parse the .csv files at the top level of the directory."""
        path = F.col("path")
        return parse_files(
            files, path.endswith(".csv") & ~path.contains("/"), self.required
        )

    def record(self, parsed: ParsedFiles, version: int) -> None:
        """Append the validation results to the audit table and log each rejected file."""
        self.audit.append(parsed.verdicts.drop("source_text"), version)
        for rejection in parsed.refusals.toLocalIterator(prefetchPartitions=True):
            log.warning(
                "Skipped %s as %s: %s",
                rejection.path,
                rejection.status,
                rejection.reason,
            )
        log.info("The verdicts on all files are in %s", self.audit.path)

    def result(self) -> DataFrame:
        return self.audit.read()


class FolderScoring(FileAudit):
    """Scores each accepted file independently and writes one CSV output for it, with a header, under ``predictions``.

    Each output contains the input columns except the source system's flag, followed by ``ADDED_COLUMNS``.
    The typed rows are also appended to the ``scores`` table, and the ``parts`` table lists the files written.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: Scorer) -> None:
        super().__init__(spark, output_dir)
        self.model = model
        self.required = sorted({*self.required, *model.required_columns})
        self.scores = self.table("scores")
        self.parts = self.table("parts")
        self.predictions = FileOutputs(
            spark, claim_output(spark, output_dir, "predictions")
        )

    def handle(self, batch: DataFrame, version: int) -> None:
        parsed = self.parse(batch)
        scored, _ = run_concurrently(
            self.spark,
            lambda: self._scored(parsed),
            lambda: self.record(parsed, version),
        )
        run_concurrently(
            self.spark,
            lambda: self._write_outputs(parsed.verdicts, scored, version),
            lambda: self.scores.append(
                scored.select(FILE_ID, ROW_NO, *TRANSACTION_COLUMNS, *ADDED_COLUMNS),
                version,
            ),
        )

    def result(self) -> DataFrame:
        return self.scores.read()

    def write_manifest(self) -> DataFrame:
        """Write and return a manifest with each accepted file's output name, row counts and predicted fraud count."""
        accepted = self._accounts().filter(F.col("status") == ACCEPTED)
        manifest = self.table("manifest")
        manifest.replace(accepted.select(FILE_ID, "path", _output_name(), *_COUNTS))
        return manifest.read()

    def reconcile(self) -> DataFrame:
        """Return one row per received CSV file with its status and, if accepted, its input and output counts."""
        csv_files = self._accounts().filter(F.col("status") != IGNORED)
        return csv_files.select(F.col("path").alias("file_name"), "status", *_COUNTS)

    def _accounts(self) -> DataFrame:
        """Return the audit table with the ``_COUNTS`` columns, reading the outputs back to count their rows."""
        is_predicted_fraud = F.substring_index("line", ",", -1) == "1"
        output_counts = (
            self.predictions.read(self.parts.read())
            .groupBy(FILE_ID)
            .agg(
                F.count("*").alias("rows_written"),
                F.count_if(is_predicted_fraud).alias("predicted_frauds"),
            )
        )
        files = (
            self.audit.read()
            .withColumnRenamed("data_rows", "rows_read")
            .join(output_counts, FILE_ID, "left")
        )
        return files.withColumns(
            {
                name: F.when(F.col("status") == ACCEPTED, F.zeroifnull(name))
                for name in _COUNTS
            }
        )

    def _scored(self, parsed: ParsedFiles) -> DataFrame:
        # Row completeness depends on each file's header, which ``is_whole`` already accounts for.
        optional = set(TRANSACTION_COLUMNS) - {"amount"}
        scored = score_transactions(
            parsed.rows, self.model, within=[FILE_ID], row_id=ROW_NO, optional=optional
        )
        return materialize(scored.filter("is_whole"))

    def _write_outputs(
        self, file_statuses: DataFrame, scored: DataFrame, version: int
    ) -> None:
        header = F.concat_ws(",", "source_text", F.lit(",".join(ADDED_COLUMNS)))
        added_fields = [
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ADDED_COLUMNS
        ]
        lines = scored.select(
            FILE_ID,
            ROW_NO,
            F.concat_ws(",", "source_text", *added_fields).alias("line"),
        )
        outputs = file_statuses.filter(F.col("status") == ACCEPTED).select(
            "*", _output_name(), header.alias("header")
        )
        self.parts.append(self.predictions.write(outputs, lines), version)


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    every: str | None = "10 seconds",
) -> FolderScoring:
    """Load the model once, then score the CSV files in ``input_dir`` as they arrive, until interrupted.

    With ``every=None`` the job scores the available files and returns. In both modes, a later call with
    the same ``output_dir`` resumes without skipping or reprocessing any file.
    """
    job = FolderScoring(spark, output_dir, load_model(spark, model_path))
    log.info("Watching %s for CSV files", input_dir)
    source = WatchedFolder(
        spark, input_dir, claim_output(spark, output_dir, "arrivals")
    )
    job.run(source.stream(), every, poll=source.poll)
    return job


def _output_name() -> Column:
    return prediction_file_name("path", "arrived_at").alias("output_name")
