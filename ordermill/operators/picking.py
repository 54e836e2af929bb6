"""Deduplicate to one row per key.

Both operators use partial aggregation, so each task emits only one row per key before the shuffle.
A key with a billion rows therefore costs no more to shuffle than a key with one row in every task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the first row per key when sorted by ``order`` (nulls first), plus any extra aggregates.

    The remaining columns break ties, so the result is independent of input order. An extra
    aggregate replaces any existing column with the same name.
    """
    return _select_row_per_key(F.min, rows, key, order, extras)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the last row per key, using the same ordering as :func:`least_per_key`."""
    return _select_row_per_key(F.max, rows, key, order, extras)


def _select_row_per_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    extras: dict[str, Column],
) -> DataFrame:
    tiebreakers = [name for name in rows.columns if name not in (*key, *order)]
    selected_row = agg_func(F.struct(*order, *tiebreakers)).alias("_chosen")
    columns = [
        name if name in key else f"_chosen.{name}"
        for name in rows.columns
        if name not in extras
    ]
    return (
        rows.groupBy(*key)
        .agg(selected_row, *[expr.alias(name) for name, expr in extras.items()])
        .select(*columns, *extras)
    )
