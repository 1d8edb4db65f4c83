"""Parse CSV exports in bulk using each file's own header, rejecting malformed files entirely.

Files are split into lines that are distributed across the cluster, so neither many small files nor one
large export ends up in a single task. An invalid file is reported through its status and never raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerhound.functions import csv_text
from ledgerhound.operators.joins import lookup_join
from ledgerhound.schema import (
    FILE_ID,
    LABEL,
    ROW_NO,
    SOURCE_FLAG,
    TRANSACTION,
    TRANSACTION_COLUMNS,
)
from ledgerhound.session import materialize
from ledgerhound.sources.folder_files import read_lines

# File statuses, in order of precedence.
IGNORED = "ignored"
MISSING = "missing"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
MALFORMED = "malformed"
ACCEPTED = "accepted"

# Captures the first non-empty line, excluding any byte-order mark and the line terminator.
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


@dataclass(frozen=True)
class ParsedFiles:
    """Validation results and parsed rows for a set of files.

    Attributes:
        verdicts: One row per file with its ``status`` and any rejection ``reason``. Accepted files also have
            a ``data_rows`` count and their header as ``source_text``.
        rows: One row per data line of the accepted files: ``file_id``, 1-based ``row_no``, the transaction
            columns, ``is_whole`` (no missing fields other than the label and source flag), and the line as
            ``source_text``. Both ``source_text`` columns exclude the source system's flag.
    """

    verdicts: DataFrame
    rows: DataFrame

    @property
    def refusals(self) -> DataFrame:
        """The rejected files and their rejection reasons."""
        return self.verdicts.filter(F.col("reason").isNotNull()).select(
            FILE_ID, "path", "status", "reason"
        )


def parse_exports(files_df: DataFrame) -> ParsedFiles:
    """Parse all files with a .csv extension (case-insensitive) as labelled exports."""
    return parse_files(files_df, F.lower("path").endswith(".csv"), required=[LABEL])


def parse_files(
    files_df: DataFrame, file_filter: Column, required: Sequence[str]
) -> ParsedFiles:
    """Parse files matching ``file_filter``, rejecting any with a missing ``required`` column or a malformed line.

    ``files_df`` must have ``file_id``, ``path``, and either the file text as ``content`` or a ``location``
    to read it from, as returned by ``describe_files``.
    """
    if "content" in files_df.columns:
        lines_df = _explode_lines(files_df.filter(file_filter))
        first_lines_df = files_df.filter(file_filter).select(
            FILE_ID, F.regexp_extract("content", _FIRST_LINE_PATTERN, 1).alias("line")
        )
        missing_files_df = files_df.select(FILE_ID).limit(0)
    else:
        lines_df = read_lines(files_df.filter(file_filter))
        first_lines_df = lines_df.filter(F.col(ROW_NO) == 0)
        missing_files_df = (
            lines_df.filter(F.col("line").isNull()).select(FILE_ID).distinct()
        )
    headers_df = materialize(
        _parse_headers(first_lines_df.filter(F.col("line") != ""), required)
    )
    layouts_df = headers_df.filter(F.col("header_fault").isNull()).select(
        FILE_ID, "layout"
    )
    parsed_df = materialize(
        _parse_typed_rows(
            lookup_join(
                lines_df.filter(F.col(ROW_NO) > 0), layouts_df, [FILE_ID], "inner"
            )
        )
    )
    error_row_no = F.when(F.col("fault").isNotNull(), F.col(ROW_NO))
    first_error = F.concat(
        F.lit("row "),
        F.min(error_row_no),
        F.lit(" has "),
        F.min_by("fault", error_row_no),
    )
    file_stats_df = parsed_df.groupBy(FILE_ID).agg(
        F.count("*").alias("lines"), first_error.alias("line_fault")
    )
    status = (
        F.when(~file_filter, IGNORED)
        .when(F.col("is_gone"), MISSING)
        .when(F.col("layout").isNull(), EMPTY)
        .when(F.size("absent") > 0, MISSING_COLUMNS)
        .when(F.coalesce("header_fault", "line_fault").isNotNull(), MALFORMED)
        .otherwise(ACCEPTED)
    )
    reason = (
        F.when(status == MISSING, "it was gone before it could be read")
        .when(status == EMPTY, "there is no header")
        .otherwise(F.coalesce("header_fault", "line_fault"))
    )
    metadata_df = files_df.drop("content", "location")
    statuses_df = materialize(
        metadata_df.join(headers_df, FILE_ID, "left")
        .join(file_stats_df, FILE_ID, "left")
        .join(missing_files_df.withColumn("is_gone", F.lit(True)), FILE_ID, "left")
        .select(
            *metadata_df.columns,
            status.alias("status"),
            reason.alias("reason"),
            F.when(status == ACCEPTED, F.zeroifnull("lines")).alias("data_rows"),
            F.when(status == ACCEPTED, F.col("source_text")).alias("source_text"),
        )
    )
    rejected_files_df = statuses_df.filter(
        F.col("status").isin(MISSING, MALFORMED)
    ).select(FILE_ID)
    return ParsedFiles(
        statuses_df,
        lookup_join(parsed_df.drop("fault"), rejected_files_df, [FILE_ID], "anti"),
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    content = F.col("content")
    text = F.when(
        content.startswith("\N{BYTE ORDER MARK}"), F.substr(content, F.lit(2))
    ).otherwise(content)
    all_lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    lines_df = files_df.select(
        FILE_ID, F.posexplode(F.array_remove(all_lines, "")).alias(ROW_NO, "line")
    )
    return lines_df.withColumn(ROW_NO, F.col(ROW_NO).cast("long")).repartition(
        FILE_ID, F.shiftright(ROW_NO, 10)
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into raw ``fields`` and add their unquoted values as ``texts``."""
    line, fields = F.col("line"), F.col("fields")
    values = F.when(
        line.contains('"'), F.transform(fields, csv_text.unquote)
    ).otherwise(fields)
    return lines_df.withColumn("fields", csv_text.split_fields(line)).withColumn(
        "texts", values
    )


def _parse_headers(lines_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate each file's header and derive its ``layout``: the column count and each known column's index."""
    column_names = F.col("texts")
    missing_columns = F.array_except(
        F.lit(list(required)).cast("array<string>"), column_names
    )
    error = (
        F.when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("the header lacks "), F.array_join(missing_columns, ", ")),
        )
        .when(~csv_text.is_well_quoted(F.col("line")), "the header has broken quoting")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names),
            "the header repeats a column name",
        )
    )
    known_columns = (*TRANSACTION_COLUMNS, SOURCE_FLAG)
    indexes = [
        (F.array_position(column_names, name).cast("int") - 1).alias(name)
        for name in known_columns
    ]
    headers_df = _split_fields(lines_df).withColumn(
        "layout", F.struct(F.size(column_names).alias("width"), *indexes)
    )
    return headers_df.select(
        FILE_ID,
        "layout",
        missing_columns.alias("absent"),
        error.alias("header_fault"),
        _fields_without_source_flag().alias("source_text"),
    )


def _parse_typed_rows(lines_df: DataFrame) -> DataFrame:
    layout, values = F.col("layout"), F.col("texts")

    def get_value(name: str) -> Column:
        return F.get(values, layout[name])

    def is_missing_data_field(index: Column) -> Column:
        return (
            csv_text.is_missing(F.get(values, index))
            & (index != layout[LABEL])
            & (index != layout[SOURCE_FLAG])
        )

    all_fields_present = (F.size(values) == layout["width"]) & ~F.arrays_overlap(
        values, F.lit(list(csv_text.NULL_VALUES))
    )
    typed_df = _split_fields(lines_df).withColumns(
        {
            **{
                field.name: csv_text.cast_field(get_value(field.name), field.dataType)
                for field in TRANSACTION
            },
            "is_whole": all_fields_present
            | ~F.exists(
                F.sequence(F.lit(0), layout["width"] - 1), is_missing_data_field
            ),
            "source_text": _fields_without_source_flag(),
        }
    )
    error = F.when(~csv_text.is_well_quoted(F.col("line")), "broken quoting")
    error = error.when(F.size(values) > layout["width"], "more fields than the header")
    for name in (
        field.name for field in TRANSACTION if isinstance(field.dataType, NumericType)
    ):
        error = error.when(
            F.col(name).isNull() & ~csv_text.is_missing(get_value(name)),
            f"an unreadable {name}",
        )
    return typed_df.select(
        FILE_ID,
        ROW_NO,
        *TRANSACTION_COLUMNS,
        "is_whole",
        "source_text",
        error.alias("fault"),
    )


def _fields_without_source_flag() -> Column:
    """Rebuild a CSV line from its raw ``fields``, padded to the header width and without the source system's flag."""
    width = F.col("layout")["width"]
    flag_index = F.col("layout")[SOURCE_FLAG]
    padded = F.concat("fields", F.array_repeat(F.lit(""), width - F.size("fields")))
    without_flag = F.concat(
        F.slice(padded, 1, flag_index), F.slice(padded, flag_index + 2, width)
    )
    return F.array_join(F.when(flag_index < 0, padded).otherwise(without_flag), ",")
