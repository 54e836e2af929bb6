"""Read and write delivered text files as numbered lines: ``file_name``, ``line_no`` and ``line``.

A delivery folder contains plain or segmented files. A folder ``segment=<n>-<file name>`` holds that
file's lines starting at line ``n``, which lets multiple tasks write one large file. Both layouts are
read in parallel, since line numbers are derived from per-split line counts. Files are identified by
their path relative to the delivery folder, so identical names in different subfolders do not collide.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.operators.lookup import Lookup
from ordermill.runner import log
from ordermill.sources import files
from ordermill.sources.scratch import materialize

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_SEGMENT_PATH = r"^(.*/)?segment=(-?[0-9]+)-([^/]*)/[^/]+$"
_METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata)(/|$)|\.crc$"
)


def unpack_lines(lines: DataFrame, folder: str) -> None:
    """Write an archive table of numbered lines to a delivery folder as segmented files, in append mode."""
    segment_lines = settings.ROWS_PER_TEXT_FILE.of(lines.sparkSession)
    block_window = Window.partitionBy(
        "file_name", F.expr(f"line_no div {segment_lines}")
    ).orderBy("line_no")
    is_consecutive = (F.lag("line_no").over(block_window) + 1).eqNullSafe(
        F.col("line_no")
    )
    segments = (
        lines.withColumn("start", F.when(~is_consecutive, F.col("line_no")))
        .withColumn(
            "segment", F.concat_ws("-", F.max("start").over(block_window), "file_name")
        )
        .sortWithinPartitions("segment", "line_no")
        .select("segment", "line")
    )
    segments.write.mode("append").partitionBy("segment").text(folder, lineSep="\r\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a delivery folder as numbered lines."""
    return number_lines(
        _with_source_metadata(spark.read.options(**_READ_OPTIONS).text(folder), folder)
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from newly landed files. Pass each micro-batch to :func:`number_lines`.

    Each file must land atomically, with all its segments. Hidden files are logged at startup.
    """
    find_hidden_files(spark, folder)
    return _with_source_metadata(
        spark.readStream.options(**_READ_OPTIONS).text(folder), folder
    )


def find_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Log and return the files and subfolders that Spark skips because their names start with ``_`` or ``.``."""
    matches, parent_globs = [], []
    while files.glob_status(spark, folder, "/".join([*parent_globs, "*"])):
        statuses = files.glob_status(spark, folder, "/".join([*parent_globs, "[_.]*"]))
        parent_globs.append("[^_.]*")
        matches += [
            "/".join(status.getPath().toString().split("/")[-len(parent_globs) :])
            for status in statuses
        ]
    hidden = sorted(name for name in matches if not _METADATA_FILE_PATTERN.search(name))
    if hidden:
        log.warning(
            "not loading %s from %s: rename them so that they do not begin with _ or a dot",
            hidden,
            folder,
        )
    return hidden


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling the lines, which must come directly from a file scan.

    Each task assigns sequential positions as it reads a split. Materializing makes these positions stable,
    and offsetting them by the line counts of the file's preceding splits gives the line numbers.
    """
    lines = materialize(
        raw_lines.withColumn("position", F.monotonically_increasing_id())
    )
    splits = lines.groupBy("path", "depth", "split").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("path").orderBy("split")
    ) - F.col("size")
    file_name, first_line = _parse_segment_uri(F.col("path"), F.col("depth"))
    offset = first_line + lines_before - F.col("first")
    offsets = splits.select(
        "path", "split", file_name.alias("file_name"), offset.alias("shift")
    )
    return (
        Lookup.computed(offsets, ["path", "split"])
        .join(lines)
        .select(
            "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line"
        )
    )


def _with_source_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add each line's file path and split, and the ``depth`` of the base folder preceding any glob pattern."""
    file_system, base = files.resolve(
        text_df.sparkSession, re.split(r"[^/]*[*?\[{]", folder)[0] or "."
    )
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(file_system.makeQualified(base).depth() - file_system.isFile(base)).alias(
            "depth"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def _parse_segment_uri(uri: Column, depth: Column) -> tuple[Column, Column]:
    """Extract the delivered file's name and the starting line number from a stored file's URI."""
    components = F.split(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/")
    path = F.array_join(F.slice(components, depth + 1, F.size(components)), "/")
    subfolder, start, name = (
        F.regexp_extract(path, _SEGMENT_PATH, group) for group in (1, 2, 3)
    )
    is_segment = path.rlike(_SEGMENT_PATH)
    file_name = F.when(is_segment, F.concat(subfolder, _url_decode(name))).otherwise(
        path
    )
    return _url_decode(file_name), F.when(is_segment, start.cast("bigint")).otherwise(1)


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
