"""A DataFrame-backed Bloom filter that can be built, stored and probed in parallel at any size.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one block, stored
as one row, and sets one bit in each of that block's eight 64-bit words. At 40 keys per block, or 13 bits
per key, the false positive rate is about 1 in 300.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import all_of, coalesce_zero
from ordermill.operators.lookup import Lookup
from ordermill.sources import files
from ordermill.sources.tables import replace_table

KEYS_PER_BLOCK = 40
_WORDS = [f"_word_{i}" for i in range(8)]
_BLOCK_BYTES_IN_MEMORY = 112
_BLOCK_COUNT = "_block_count"


@dataclass(frozen=True)
class BloomFilter:
    """An approximate membership filter for a set of 64-bit integers."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        block_count = df.count() // KEYS_PER_BLOCK + 1
        words = [F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS]
        return cls(
            df.groupBy(_block_index(key, block_count).alias("_block")).agg(*words),
            block_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        block_count = files.read_marker(spark, files.join(path, _BLOCK_COUNT))
        if not block_count:
            raise FileNotFoundError(f"no complete Bloom filter is stored at {path}")
        schema = ", ".join(f"{name} bigint" for name in ("_block", *_WORDS))
        return cls(spark.read.schema(schema).parquet(path), int(block_count))

    def save(self, path: str) -> None:
        replace_table(self.blocks, path)
        files.write_marker(
            self.blocks.sparkSession,
            files.join(path, _BLOCK_COUNT),
            str(self.block_count),
        )

    def probe(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add ``output_column``: true if the key might be in the set, false if it is definitely absent."""
        blocks = Lookup(
            self.blocks, ["_block"], self.block_count * _BLOCK_BYTES_IN_MEMORY
        )
        all_bits_set = all_of(
            coalesce_zero(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS
        )
        with_block = df.withColumn("_block", _block_index(key, self.block_count))
        return blocks.join(with_block).select(
            *df.columns, all_bits_set.alias(output_column)
        )


def _block_index(key: str, block_count: int) -> Column:
    return F.expr(f"pmod(xxhash64(CAST({key} AS bigint)), {block_count})")


def _bit_mask(key: str, word: str) -> Column:
    return F.expr(
        f"shiftleft(1L, CAST(xxhash64(CAST({key} AS bigint), '{word}') & 63 AS int))"
    )
