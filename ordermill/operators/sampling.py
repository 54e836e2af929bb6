"""Deterministic sampling and weighted random assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.draws import DEFAULT_SEED, KeyedRandom
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running_overall

# Each pass of the threshold search splits the remaining range into 2 ** 12 buckets.
_BUCKET_BITS = 12
# Weights are scaled to integers whose total is small enough for a double to represent exactly.
_WEIGHT_SCALE = 2**52


def exact_sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``round(fraction * row_count)`` rows, uniformly and without replacement.

    ``key`` must be a unique 64-bit integer column; the hash is one-to-one on such keys, so there are
    no ties. The rows with the smallest hashes are selected. The threshold is found by aggregating on
    the key column alone, so the full rows are only filtered, never sorted or shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = KeyedRandom([key], seed).bits("sample")
    threshold = _find_sample_threshold(df.select(key_hash.alias("draw")), fraction)
    return df.limit(0) if threshold is None else df.where(key_hash <= threshold)


def _find_sample_threshold(hashes: DataFrame, fraction: float) -> int | None:
    """Find the sample's largest hash by iteratively refining a histogram; None for an empty sample."""
    rank, shift = None, 64
    while True:
        shift = max(shift - _BUCKET_BITS, 0)
        by_bucket = hashes.groupBy(F.shiftright("draw", shift).alias("cell"))
        buckets = sorted(
            by_bucket.agg(F.count("*"), F.min("draw"), F.max("draw")).collect()
        )
        if rank is None:
            rank = round(fraction * sum(row_count for _, row_count, _, _ in buckets))
            if rank == 0:
                return None
        for _, row_count, min_hash, max_hash in buckets:
            if rank <= row_count:
                break
            rank -= row_count
        if rank == 1:
            return min_hash
        if rank == row_count or min_hash == max_hash:
            return max_hash
        hashes = hashes.where(F.col("draw").between(min_hash, max_hash))


def weighted_choice(
    df: DataFrame, uniform: Column, options: DataFrame, option_col: str, weight_col: str
) -> DataFrame:
    """Assign each row a value of ``options[option_col]`` with probability proportional to its weight.

    ``uniform`` is the row's uniform random value between 0 and 1. Only options with a positive weight
    are eligible; if there are none, the result is null. Each option covers an integer range of the
    cumulative weight. Splitting the total into as many equal-width buckets as there are options turns
    the range join into an equi-join with at most two candidates per row on average.
    """
    options = options.where(F.col(weight_col) > 0).select(option_col, weight_col)
    option_count, max_weight = options.agg(F.count("*"), F.max(weight_col)).first()
    if option_count == 0:
        return df.withColumn(
            option_col, F.lit(None).cast(options.schema[option_col].dataType)
        )

    scaled_weight = F.greatest(
        F.floor(F.col(weight_col) / max_weight * (_WEIGHT_SCALE // option_count)),
        F.lit(1),
    )
    scaled_options = options.select(option_col, scaled_weight.alias("_tickets"))
    total_weight = scaled_options.agg(F.sum("_tickets")).first()[0]
    bucket_width = -(-total_weight // option_count)
    ranges = running_overall(
        scaled_options, [option_col], sums={"_end": F.col("_tickets")}
    ).selectExpr(
        option_col,
        "_end - _tickets AS _start",
        "_end",
        f"explode(sequence((_end - _tickets) div {bucket_width}, (_end - 1) div {bucket_width})) AS _cell",
    )
    bucketed = df.withColumn("_ticket", F.floor(uniform * total_weight))
    bucketed = bucketed.withColumn("_cell", F.expr(f"_ticket div {bucket_width}"))
    candidates = Lookup.computed(ranges, ["_cell"]).join(bucketed, "inner")
    return candidates.where("_start <= _ticket AND _ticket < _end").select(
        *df.columns, option_col
    )
