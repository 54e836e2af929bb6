"""Join a large DataFrame to a lookup table that has one or a few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.columns import coalesce_zero
from ordermill.functions.sql import quoted
from ordermill.operators.frames import join_null_safe
from ordermill.operators.skew import detect_hot_keys
from ordermill.sources.scratch import materialize_with_metrics

_SALT = "_salt"
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
# Unlike floating-point sums and collected lists, values of these types are stable across task retries.
_DETERMINISTIC_TYPES = ("bigint", "int", "string", "date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose estimated size determines the join strategy.

    Small tables are broadcast to avoid a shuffle. Large tables use a sort-merge join, with hot keys
    salted to spread their rows across all tasks. Join keys must have the same types on both sides.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    null_is_a_key: bool = False

    @classmethod
    def stored(
        cls, table: DataFrame, keys: Sequence[str], null_is_a_key: bool = False
    ) -> "Lookup":
        """Create a lookup from a table that is cheap to re-read, scanning it to estimate its size."""
        return cls(
            table,
            keys,
            table.agg(estimate_memory_bytes(table)).first()[0],
            null_is_a_key,
        )

    @classmethod
    def computed(
        cls, table: DataFrame, keys: Sequence[str], null_is_a_key: bool = False
    ) -> "Lookup":
        """Create a lookup by materializing a table and estimating its size in the same pass."""
        materialized, metrics = materialize_with_metrics(
            table, size_bytes=estimate_memory_bytes(table)
        )
        return cls(materialized, keys, metrics["size_bytes"], null_is_a_key)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= settings.BROADCAST_BYTES.of(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self.is_small:
            return self._join(df, F.broadcast(self.table), self.keys, how)
        is_hot_key = detect_hot_keys(df, self.keys)
        if is_hot_key is None:
            return self._join(df, self.table.hint("merge"), self.keys, how)
        salt_count = F.when(
            is_hot_key, settings.get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        salted = df.withColumn(
            _SALT, F.when(is_hot_key, F.pmod(_salt(df), salt_count)).otherwise(0)
        )
        replicated = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return self._join(
            salted, replicated.hint("merge"), [*self.keys, _SALT], how
        ).drop(_SALT)

    def _join(
        self, df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        return (
            join_null_safe(df, table, keys, how)
            if self.null_is_a_key
            else df.join(table, list(keys), how)
        )


def _salt(df: DataFrame) -> Column:
    """Compute a salt from the row hash and the partition id.

    The hash spreads a key whose rows share a partition; the partition id spreads exact duplicates
    that come from different partitions.
    """
    hash_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in _DETERMINISTIC_TYPES
    ]
    return F.hash(F.lit(0), *hash_columns).cast("bigint") + F.spark_partition_id()


def estimate_memory_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the rows' size in an in-memory hash table, including variable-width data."""
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns)).cast(
        "bigint"
    )
    variable_bytes = [
        coalesce_zero(F.octet_length(F.col(quoted(name)).cast("string")))
        for name, dtype in table.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    return coalesce_zero(F.sum(sum(variable_bytes, fixed_bytes)))
