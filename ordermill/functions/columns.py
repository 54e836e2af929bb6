"""Small helpers for combining column expressions."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """The list of those names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(holds, name) for name, holds in conditions.items()])
    )


def has_multiple_values(column: str) -> Column:
    """Aggregate: whether a column takes more than one value in a group, null being a value.

    It keeps two values per group, however many distinct ones there are.
    """
    boxed = F.struct(column)
    return F.min(boxed) != F.max(boxed)


def prevent_inlining(costly: Column) -> Column:
    """The same value, but later filters read it instead of each getting a copy of the expression."""
    return F.explode(F.array(costly))
