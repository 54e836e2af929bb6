"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task's memory.
This module instead computes cumulative counts over the sorted values, so a quantile becomes an
ordinary aggregate over that distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the cumulative distribution, with one row per key and distinct non-null ``value``.

    ``count`` is the value's frequency, ``through`` is the cumulative count up to and including it,
    and ``total`` is the key's non-null row count.
    """
    values = df.select(*keys, value.alias("value")).where(F.isnotnull("value"))
    return running(
        values.groupBy(*keys, "value").count(),
        keys,
        ["value"],
        detect_hot_keys(df, keys),
        sums={"through": F.col("count")},
        totals={"total": F.col("count")},
    )


def percentile(percent: int) -> Column:
    """Aggregate a distribution to the smallest value with at least ``percent`` % of the rows at or below it."""
    return F.min(
        F.when(F.col("through") * 100 >= F.col("total") * percent, F.col("value"))
    )


def median() -> Column:
    """Aggregate a distribution to its middle value, or the mean of the two middle values."""
    upper_middle = F.min(F.when(F.col("through") * 2 > F.col("total"), F.col("value")))
    return percentile(50) / 2 + upper_middle / 2


def count_rows_above(threshold: float) -> Column:
    """Aggregate a distribution to the number of rows whose value exceeds ``threshold``."""
    return F.sum(F.when(F.col("value") > threshold, F.col("count")).otherwise(0))
