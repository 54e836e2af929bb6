"""Hot key detection for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import settings

# The sample fraction is chosen so that the smallest hot key is expected to appear this many times.
_TARGET_SAMPLE_HITS = 1000


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot when its row count exceeds half of an average shuffle partition. There can be at most
    twice as many such keys as partitions, which bounds what is collected to the driver. The result only
    selects between two equivalent execution strategies, so estimated counts of hashed keys are enough.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * settings.get_shuffle_partitions(spark)
    min_rows = settings.HOT_KEY_ROWS.of(spark)
    fraction = _TARGET_SAMPLE_HITS / max(min_rows, _TARGET_SAMPLE_HITS)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.select(key_hash.alias("fingerprint"))
        .sample(fraction, seed=0)
        .rollup("fingerprint")
        .count()
    )
    top_counts = dict(key_counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    threshold = max(min_rows * fraction, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = [
        hash_value
        for hash_value, row_count in top_counts.items()
        if row_count > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
