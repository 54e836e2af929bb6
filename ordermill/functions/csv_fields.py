"""Strict parsing of CSV records (RFC 4180) and their field values.

Spark's CSV reader tolerates malformed quoting and accepts many formats for a value. Deliveries must be
rejected for exactly those errors, so they are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?Z?\z"
)


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_record` field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it does not match that type's format."""
    if data_type in ("int", "bigint"):
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
    if data_type == "double":
        number = text.try_cast(data_type)
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type == "timestamp_ntz":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if data_type == "string":
        return text
    raise ValueError(f"no CSV form is defined for type {data_type!r}")
