"""Small-file compaction for partitioned tables."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.runner import job, log
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.tables import empty_table

TARGET_BYTES = 128 << 20


def file_sizes(table: PartitionedTable) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per partition, using only the file listing."""
    partition_column = table.partition_column
    listing = table.spark.read.format("binaryFile").load(table.location)
    if partition_column not in listing.columns:
        listing = empty_table(
            table.spark,
            {partition_column: table.types[partition_column], "length": "bigint"},
        )
    return listing.groupBy(partition_column).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


@job
def compact(
    table: PartitionedTable, key: str, target_bytes: int = TARGET_BYTES
) -> list:
    """Compact the partitions that have more files than their size requires, and return their partition values.

    Rows are hash-partitioned and sorted by ``key``, which should be unique, with one task per output file.
    The new files replace the old ones only after their row counts and checksums are verified to match.
    """
    table.finish_load()
    partition_column = table.partition_column
    fragmented = (
        file_sizes(table)
        .withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
        .where("files > wanted")
    )
    to_compact = sorted(
        fragmented.select(table.partition_name, partition_column, "wanted").collect()
    )
    if not to_compact:
        return []
    partition_names, partitions, target_file_counts = map(list, zip(*to_compact))
    original = table.read(partitions)

    def build_revision() -> tuple[Sequence, DataFrame]:
        file_count, offset = (
            F.map_from_arrays(F.lit(partition_names), F.lit(list(values)))[
                table.partition_name
            ]
            for values in (
                target_file_counts,
                itertools.accumulate(target_file_counts[:-1], initial=0),
            )
        )
        repartitioned = original.repartitionById(
            sum(target_file_counts), offset + F.pmod(F.hash(key), file_count)
        )
        return partitions, repartitioned.sortWithinPartitions(partition_column, key)

    def verify_checksums(compacted: DataFrame) -> None:
        if _checksums(compacted, partition_column) != _checksums(
            original, partition_column
        ):
            raise RuntimeError(
                f"the compacted files of {table.location} do not hold its rows; the old ones stay"
            )

    table.revise(build_revision, is_clustered=True, verify=verify_checksums)
    log.info(
        "%d partitions of %s compacted to %d files",
        len(partitions),
        table.location,
        sum(target_file_counts),
    )
    return partitions


def _checksums(df: DataFrame, partition_column: str) -> set[tuple]:
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(38, 0)"
    )
    return set(
        df.groupBy(partition_column).agg(F.count("*"), F.sum(row_hash)).collect()
    )
