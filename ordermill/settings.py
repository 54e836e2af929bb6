"""Size thresholds for selecting execution strategies. None of them affects results."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.ordermill.broadcastBytes", 64 * 1024 * 1024)

# Skew threshold: a key with at most this many rows is never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.ordermill.hotKeyRows", 100_000)

# Maximum rows per text output file, so that downstream reads stay parallel.
ROWS_PER_TEXT_FILE = Setting("spark.ordermill.rowsPerTextFile", 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
