"""Read and write the flat order table as a folder of CSV or Parquet files."""

import csv
import functools
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill import settings
from ordermill.functions.columns import prevent_inlining
from ordermill.runner import log
from ordermill.schema import ORDER_COLUMNS, ORDER_TYPES, ddl
from ordermill.sources import files
from ordermill.sources.csv_records import leaves_quote_open, read_records
from ordermill.sources.scratch import new_folder, materialize, released_afterwards
from ordermill.sources.tables import replace_dense

FORMATS = ("csv", "parquet")
SOURCE_FORMATS = (*FORMATS, "csv-split", "csv-lines")
OUTPUT_FORMATS = (*FORMATS, "csv-gzip")

_LARGE_FILE_BYTES = 256 << 20

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is significant.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MULTILINE_CSV_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_orders(
    orders: DataFrame,
    location: str,
    file_format: str = "csv",
    as_one_file: bool = False,
) -> None:
    """Overwrite ``location`` with the 17 order columns.

    CSV is lossless except that empty strings and nulls are indistinguishable. Reading a multiline CSV file
    in parallel costs an extra pass, so output files are kept small. Use ``as_one_file`` for consumers that
    require a single file. CSV is still written in parallel, to scratch files that are then concatenated under
    one header. Parquet files cannot be concatenated, so a single task writes all rows.

    ``csv-gzip`` writes gzip-compressed CSV, which :func:`read_orders` reads as ``csv``.
    """
    spark = orders.sparkSession
    if _validate_format(file_format, OUTPUT_FORMATS) == "parquet":
        orders = orders.coalesce(1) if as_one_file else orders
        replace_dense(orders.select(*ORDER_COLUMNS), location)
        return
    write_csv = functools.partial(
        _write_csv, **(_GZIP if file_format == "csv-gzip" else {})
    )
    as_text = orders.selectExpr(
        *[f"CAST({name} AS string) AS {name}" for name in ORDER_COLUMNS]
    )
    if not as_one_file:
        write_csv(
            as_text, location, rows_per_file=settings.ROWS_PER_TEXT_FILE.of(spark)
        )
        return
    with released_afterwards():
        parts_folder = new_folder(spark, "parts")
        write_csv(as_text, parts_folder, header=False)
        write_csv(as_text.limit(0), location)
        (header_file,) = files.list_part_files(spark, location)
        files.extend(spark, header_file, files.list_part_files(spark, parts_folder))


def read_orders(
    spark: SparkSession, location: str, file_format: str = "csv"
) -> DataFrame:
    """Read a file, folder or glob of order files into one DataFrame with the declared schema.

    ``csv`` supports multiline values. Small files are read by one task each. Large files use ``csv-split``,
    which returns the same rows but finds record boundaries in a first pass so that a file can be read in parallel.
    ``csv-lines`` skips that pass for files with one record per line, and fails on a line with an unclosed quote.

    Columns are matched by each file's header. Missing columns are null, and unknown columns are logged
    and dropped. A value that cannot be cast fails the read; load deliveries that may contain invalid values
    through :mod:`ordermill.plans.bronze.ingest`, which quarantines them.
    """
    if _validate_format(file_format, SOURCE_FORMATS) == "parquet":
        return spark.read.schema(ddl(ORDER_TYPES)).parquet(location)
    text_df = spark.read.text(location)
    uris = text_df.inputFiles()
    headers_and_sizes = files.read_first_lines(spark, uris)
    if file_format == "csv" and _has_large_files(
        text_df, [size for _, size in headers_and_sizes]
    ):
        file_format = "csv-split"
    paths_by_header = _group_files_by_header(
        uris, [header for header, _ in headers_and_sizes]
    )
    if len(paths_by_header) <= 1:
        paths_by_header = {
            next(iter(paths_by_header), ",".join(ORDER_COLUMNS)): [location]
        }
    dfs = [
        _read_csv(spark, paths, header, file_format)
        for header, paths in sorted(paths_by_header.items())
    ]
    return functools.reduce(DataFrame.unionByName, dfs)


def read_orders_columnar(
    spark: SparkSession,
    location: str,
    file_format: str = "csv",
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Read selected columns with :func:`read_orders`, materializing CSV so that repeated scans do not reparse it."""
    orders = read_orders(spark, location, file_format).select(*columns)
    return orders if file_format == "parquet" else materialize(orders)


def _validate_format(file_format: str, supported_formats: Sequence[str]) -> str:
    if file_format not in supported_formats:
        raise ValueError(
            f"unknown file format {file_format!r}; expected one of {supported_formats}"
        )
    return file_format


def _write_csv(
    as_text: DataFrame,
    location: str,
    header: bool = True,
    rows_per_file: int = 0,
    **options: str,
) -> None:
    writer = as_text.write.options(
        **_MULTILINE_CSV_OPTIONS,
        emptyValue="",
        lineSep="\n",
        maxRecordsPerFile=rows_per_file,
    )
    writer.options(**options).mode("overwrite").csv(location, header=header)


def _has_large_files(text_df: DataFrame, sizes: Sequence[int]) -> bool:
    """Check whether one task per file would leave most cores idle or cause a straggler task."""
    return bool(sizes) and (
        max(sizes) > _LARGE_FILE_BYTES
        or text_df.rdd.getNumPartitions() > 2 * len(sizes)
    )


def _group_files_by_header(
    uris: Sequence[str], headers: Sequence[str | None]
) -> dict[str, list[str]]:
    """Group file paths by header, escaping any glob metacharacters in the paths."""
    paths_by_header: dict[str, list[str]] = {}
    for uri, header in zip(uris, headers):
        if header is not None:
            paths_by_header.setdefault(header, []).append(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
            )
    return paths_by_header


def _read_csv(
    spark: SparkSession, paths: list[str], header: str, file_format: str
) -> DataFrame:
    columns = next(csv.reader([header]))
    unknown_columns = [name for name in columns if name not in ORDER_COLUMNS]
    if unknown_columns == columns:
        raise ValueError(f"the first line of {paths[0]} names no order column")
    if unknown_columns:
        log.warning(
            "leaving out the columns %s of %s, which are not order columns",
            unknown_columns,
            paths[0],
        )
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    if file_format == "csv":
        raw_df = (
            spark.read.schema(string_schema)
            .options(**_MULTILINE_CSV_OPTIONS, enforceSchema=False)
            .csv(paths)
        )
    else:
        records = (
            read_records(spark, paths)
            if file_format == "csv-split"
            else _require_complete_lines(spark.read.text(paths))
        )
        fields = prevent_inlining(
            F.from_csv("value", string_schema.toDDL(), _DIALECT)
        ).alias("fields")
        raw_df = (
            records.where(~F.col("value").isin("", header))
            .select(fields)
            .select("fields.*")
        )
    return raw_df.selectExpr(
        *[
            f"{_cast_sql(name, dtype) if name in columns else f'CAST(NULL AS {dtype})'} AS {name}"
            for name, dtype in ORDER_TYPES.items()
        ]
    )


def _require_complete_lines(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    error_message = F.concat(
        F.lit("a quote is left open; read values that span lines as csv: "),
        F.left(line, F.lit(200)),
    )
    validated_line = F.when(
        leaves_quote_open(line), F.raise_error(error_message)
    ).otherwise(line)
    return lines.select(prevent_inlining(validated_line).alias("value"))


def _cast_sql(name: str, dtype: str) -> str:
    """Build SQL to cast a string column, accepting ``12.0`` as an integer and preserving wall-clock times."""
    if dtype == "string":
        return name
    candidates = (
        [name, f"regexp_replace({name}, '[.]0+$', '')"]
        if dtype in ("int", "bigint")
        else [name]
    )
    casts = ", ".join(f"try_cast({candidate} AS {dtype})" for candidate in candidates)
    return f"IF({name} IS NULL, NULL, coalesce({casts}, raise_error('{name} is not a valid {dtype}: ' || {name})))"
