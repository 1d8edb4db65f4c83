"""Column expressions for parsing and validating individual CSV lines.

Spark's CSV reader maps columns by position and tolerates malformed quoting. Each incoming file has its
own header and must be rejected if malformed, so lines are parsed from raw text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "NaN", "null")

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_well_quoted(line: Column) -> Column:
    """Check that quotes enclose entire fields and that embedded quotes are escaped by doubling."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. A field with malformed quoting ends at the next comma."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its embedded quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def is_missing(field: Column) -> Column:
    """Check whether the field is null or one of ``NULL_VALUES``."""
    return field.isNull() | field.isin(*NULL_VALUES)


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, returning null for missing or invalid values."""
    if isinstance(data_type, StringType):
        return F.when(~is_missing(field), field)
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    return F.when(field.rlike(pattern), field.try_cast(data_type))
