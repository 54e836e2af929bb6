"""Skew-tolerant running sums and previous values over ordered rows.

A window function sends all rows of a key to one task. That works for most keys, but not for a hot
key holding a third of the table. Hot keys are therefore range-partitioned into consecutive slices
of equal size. Each slice is windowed independently, then combined with the values carried over
from earlier slices, which come from a table with one row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.operators.frames import join_null_safe
from ordermill.sources.scratch import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class _OutputColumns:
    """Output column names, grouped by type of window aggregate."""

    sums: Sequence[str]
    totals: Sequence[str]
    previous: Sequence[str]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: Column | None,
    *,
    sums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by ``keys`` and sorted by ``order``.

    Args:
        order: sort columns, which must order the rows of each key without ties.
        hot: predicate for the hot keys to slice, from :func:`ordermill.operators.skew.detect_hot_keys`.
        sums: non-null expressions to sum up to and including the current row.
        totals: non-null expressions to sum over all rows of the key.
        previous: expressions for which to return the last non-null value before the current row.
    """
    sums = sums or {}
    totals = totals or {}
    previous = previous or {}
    outputs = _OutputColumns(list(sums), list(totals), list(previous))
    rows = rows.withColumns({**sums, **totals, **previous})
    if hot is None:
        return _scan(rows, keys, order, outputs)
    non_skewed = _scan(rows.where(~hot), keys, order, outputs)
    return non_skewed.unionByName(
        _scan_in_slices(rows.where(hot), keys, order, outputs)
    )


def running_overall(
    rows: DataFrame, order: Sequence[Column | str], **outputs: Mapping[str, Column]
) -> DataFrame:
    """Apply :func:`running` to the whole table by treating it as a single hot key."""
    with_constant_key = rows.withColumn(_WHOLE_TABLE, F.lit(True))
    return running(
        with_constant_key, [_WHOLE_TABLE], order, F.lit(True), **outputs
    ).drop(_WHOLE_TABLE)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    outputs: _OutputColumns,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in outputs.sums}
        | {name: F.sum(name).over(full_window) for name in outputs.totals}
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in outputs.previous
        }
    )


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    outputs: _OutputColumns,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them identical in both downstream plans.
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    sliced = materialize(
        partitioned.withColumns(
            {_SLICE: F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    slice_key = [*keys, _SLICE]
    # Safe to broadcast: ranges are consecutive, so there are fewer carry rows than hot keys plus shuffle partitions.
    carries = F.broadcast(_compute_slice_carries(sliced, keys, outputs))
    joined = join_null_safe(
        _scan(sliced, slice_key, ["_place"], outputs), carries, slice_key, "inner"
    )
    return joined.withColumns(
        {name: F.col(name) + F.col(_carry_column_name(name)) for name in outputs.sums}
        | {name: F.col(_carry_column_name(name)) for name in outputs.totals}
        | {
            name: F.coalesce(name, _carry_column_name(name))
            for name in outputs.previous
        }
    ).select(*rows.columns)


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], outputs: _OutputColumns
) -> DataFrame:
    """For each slice of a key, compute the key's totals and the sums and last non-null values of earlier slices."""
    per_slice = sliced.groupBy(*keys, _SLICE).agg(
        *[F.sum(name).alias(name) for name in (*outputs.sums, *outputs.totals)],
        *[
            F.max_by(name, F.when(F.isnotnull(name), F.col("_place"))).alias(name)
            for name in outputs.previous
        ],
    )
    full_window = Window.partitionBy(*keys)
    preceding_window = full_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_slice.select(
        *keys,
        _SLICE,
        *[
            coalesce_zero(F.sum(name).over(preceding_window)).alias(
                _carry_column_name(name)
            )
            for name in outputs.sums
        ],
        *[
            F.sum(name).over(full_window).alias(_carry_column_name(name))
            for name in outputs.totals
        ],
        *[
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(_carry_column_name(name))
            for name in outputs.previous
        ],
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
