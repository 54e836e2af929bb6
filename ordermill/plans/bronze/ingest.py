"""Parse the lines of delivered CSV files into typed orders.

The input has ``file_name``, ``line_no`` and ``line`` columns, and each file's first line is its header.
Headers are parsed once and joined to the lines, so parsing stays distributed and a file never has to
be collected into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import prevent_inlining
from ordermill.functions.csv_fields import parse_field, split_record, unquoted
from ordermill.operators.lookup import Lookup
from ordermill.operators.picking import least_per_key
from ordermill.schema import ORDER_COLUMNS, ORDER_TYPES

# Bit flags for the types a string can be parsed as, in order of precedence.
_TYPE_FLAGS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def _split_records(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` (null unless the field count matches the header) and flag ``is_header``.

    Also adds the header's ``names``, ``places`` (order column indices) and ``extra_names``.
    """
    headers = least_per_key(lines, ["file_name"], ["line_no"]).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.transform(split_record(F.col("line")), unquoted).alias("names"),
    )
    indices = F.transform(
        F.lit(list(ORDER_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    extra_names = F.array_except("names", F.lit(["", *ORDER_COLUMNS]))
    headers = headers.withColumns({"places": indices, "extra_names": extra_names})
    with_header = Lookup.computed(headers, ["file_name"]).join(lines)
    return with_header.withColumn(
        "fields", prevent_inlining(split_record(F.col("line")))
    ).withColumns(
        {
            "is_header": F.col("line_no") == F.col("header_no"),
            "fields": F.when(
                F.array_size("fields") == F.array_size("names"), F.col("fields")
            ),
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed order columns, adding ``is_header`` and a ``reason`` for rejected lines.

    Fields map to columns by exact header name; empty fields and missing columns are null. The reason
    is ``structure`` for malformed quoting or a wrong field count, and ``value`` for a field that fails
    type conversion, with the first such column in ``bad_column``. ``extras`` lists the ``name`` and
    ``value`` of non-empty fields outside the order schema. Duplicate names use the first occurrence.
    """

    def get_extra_field(name: Column) -> Column:
        field = F.get("fields", F.array_position("names", name).cast("int") - 1)
        return F.struct(name.alias("name"), unquoted(field).alias("value"))

    extras = F.filter(
        F.transform("extra_names", get_extra_field), lambda field: field.value != ""
    )
    records = _split_records(lines).withColumn("extras", extras)
    fields = records.selectExpr(
        "file_name",
        "line_no",
        "line",
        "is_header",
        "extras",
        "fields IS NULL AS is_broken",
        *[
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(ORDER_COLUMNS)
        ],
    )
    raw_values = F.struct(
        *[
            F.nullif(unquoted(F.col(name)), F.lit("")).alias(name)
            for name in ORDER_COLUMNS
        ]
    )
    typed = fields.withColumn("texts", prevent_inlining(raw_values)).withColumns(
        {
            name: parse_field(F.col(f"texts.{name}"), dtype)
            for name, dtype in ORDER_TYPES.items()
        }
    )
    cast_failures = [
        F.when(F.expr(f"texts.{name} IS NOT NULL AND {name} IS NULL"), name)
        for name, dtype in ORDER_TYPES.items()
        if dtype != "string"
    ]
    reason = F.when(F.col("is_broken"), "structure").when(
        F.isnotnull("bad_column"), "value"
    )
    return typed.withColumn("bad_column", F.coalesce(*cast_failures)).select(
        "file_name",
        "line_no",
        "line",
        "is_header",
        reason.alias("reason"),
        "bad_column",
        *ORDER_COLUMNS,
        "extras",
    )


def _is_accepted() -> Column:
    return ~F.col("is_header") & F.isnull("reason")


def _is_rejected() -> Column:
    return ~F.col("is_header") & F.isnotnull("reason")


def drop_accepted_text(parsed_lines: DataFrame) -> DataFrame:
    """Keep the raw text of rejected lines only, halving the data stored between parsing and writing."""
    return parsed_lines.withColumn("line", F.when(_is_rejected(), F.col("line")))


def select_accepted_orders(parsed_lines: DataFrame, *extra_cols: str) -> DataFrame:
    return parsed_lines.where(_is_accepted()).select(
        "file_name", "line_no", *ORDER_COLUMNS, *extra_cols
    )


def get_extra_columns(parsed_lines: DataFrame) -> list[str]:
    """Return the sorted header names that are not in the order schema."""
    names = parsed_lines.where("is_header").select(F.explode("extras.name")).distinct()
    return sorted(name for (name,) in names.collect())


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(_is_rejected()).select(
        "file_name", "line_no", "line", "reason", "bad_column"
    )


def file_receipts(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's accepted and rejected line counts and the date range of its accepted orders."""
    order_date = F.when(_is_accepted(), F.col("order_date"))
    return parsed_lines.groupBy("file_name").agg(
        F.count_if(_is_accepted()).alias("accepted_lines"),
        F.count_if(_is_rejected()).alias("rejected_lines"),
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values for each column of each file."""
    cells = _split_records(lines).select(
        "file_name", "names", "is_header", F.posexplode("fields").alias("at", "field")
    )
    values = cells.select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        F.get("names", "at").alias("column_name"),
        F.when(
            ~F.col("is_header"), F.nullif(unquoted(F.col("field")), F.lit(""))
        ).alias("value"),
    )
    column_stats = values.groupBy("file_name", "position", "column_name").agg(
        F.count("value").alias("filled_values"),
        F.bit_and(_compatible_types(F.col("value"))).alias("fits"),
    )
    candidates = [
        F.when(F.col("fits").bitwiseAND(flag) != 0, dtype)
        for dtype, flag in _TYPE_FLAGS.items()
    ]
    return column_stats.withColumn(
        "inferred_type", F.coalesce(*candidates, F.lit("string"))
    ).drop("fits")


def _compatible_types(value: Column) -> Column:
    """Return a bitmask of compatible types. The common cases, plain text and short integers, skip casting."""

    def get_integer_flag(dtype: str) -> Column:
        return F.when(
            ~value.contains(".") & parse_field(value, dtype).isNotNull(),
            _TYPE_FLAGS[dtype],
        ).otherwise(0)

    return (
        F.when(F.ascii(value) > ord("9"), 0)
        .when(
            value.rlike(r"\A[0-9]{1,9}\z"),
            _TYPE_FLAGS["int"] + _TYPE_FLAGS["bigint"] + _TYPE_FLAGS["double"],
        )
        .when(parse_field(value, "timestamp_ntz").isNotNull(), _TYPE_FLAGS["timestamp"])
        .when(
            parse_field(value, "double").isNotNull(),
            get_integer_flag("int")
            + get_integer_flag("bigint")
            + _TYPE_FLAGS["double"],
        )
        .when(value.isNotNull(), 0)
    )
