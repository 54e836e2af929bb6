"""General-purpose DataFrame helpers."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.columns import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip would."""
    return df.selectExpr(
        *[
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to a partition count sized for ``row_count``. A single partition can be grouped without a shuffle."""
    return df.coalesce(
        min(row_count // settings.HOT_KEY_ROWS.of(df.sparkSession) + 1, 2**31 - 1)
    )
