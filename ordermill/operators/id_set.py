"""An exact set of 64-bit ids, stored as a bitmap table with one row per block of 64 consecutive ids.

Dense ids therefore remain small enough to broadcast long after a plain id list would exceed the threshold.
Sparse ids take one row each, as in a plain list, and fall back to a shuffle join when the set is large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.sql import quoted
from ordermill.operators.lookup import Lookup
from ordermill.sources import files

_BLOCK, _BITS = "_block", "_bits"
_SIZE_METADATA = "_size_bytes"


@dataclass(frozen=True)
class IdSet:
    """The distinct non-null values of one ``bigint`` column."""

    blocks: Lookup
    column: str

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "IdSet":
        ids = df.where(F.isnotnull(quoted(column)))
        blocks = ids.groupBy(_block_index(column).alias(_BLOCK)).agg(
            F.bit_or(_bit_mask(column)).alias(_BITS)
        )
        return cls(Lookup.computed(blocks, [_BLOCK]), column)

    @classmethod
    def read(cls, spark: SparkSession, path: str, column: str) -> "IdSet":
        """Load a set saved by :meth:`write`, using ``column`` as the id column."""
        size_bytes = files.read_marker(spark, files.join(path, _SIZE_METADATA))
        if not size_bytes:
            raise FileNotFoundError(f"there is no complete set of ids at {path}")
        blocks = spark.read.schema(f"{_BLOCK} bigint, {_BITS} bigint").parquet(path)
        return cls(Lookup(blocks, [_BLOCK], int(size_bytes)), column)

    def write(self, path: str) -> None:
        """Write the set to a new directory. The size metadata is written last and doubles as a completion marker."""
        table = self.blocks.table
        table.write.parquet(path)
        files.write_marker(
            table.sparkSession,
            files.join(path, _SIZE_METADATA),
            str(self.blocks.size_bytes),
        )

    def mark(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column``: true if the row's id is in the set, false otherwise."""
        joined = self.blocks.join(df.withColumn(_BLOCK, _block_index(self.column)))
        return joined.withColumn(
            output_column,
            coalesce_zero(_bit_mask(self.column).bitwiseAND(F.col(_BITS))) != 0,
        ).drop(_BLOCK, _BITS)


def _block_index(column: str) -> Column:
    return F.shiftright(quoted(column), 6)


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({quoted(column)} & 63))")
