"""Split a DataFrame into consecutive batches by arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_arrival(rows: DataFrame, arrival: Column, batches: int) -> list[DataFrame]:
    """Split ``rows`` into roughly equal batches by consecutive ranges of the integer ``arrival``.

    Every row belongs to exactly one batch. Rows with a null ``arrival`` go into the first batch.
    """
    percentiles = [i / batches for i in range(1, batches)]
    bounds = (
        rows.agg(F.percentile_approx(arrival, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    if not bounds:
        return [rows]
    middle_conditions = [
        (arrival > low) & (arrival <= high) for low, high in zip(bounds, bounds[1:])
    ]
    conditions = [
        arrival.isNull() | (arrival <= bounds[0]),
        *middle_conditions,
        arrival > bounds[-1],
    ]
    return [rows.where(condition) for condition in conditions]
