"""Surrogate keys hashed from natural keys, so fact tables can derive them without a dimension join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PART_SEPARATOR = "|"


def surrogate_key(natural_key: Column) -> Column:
    """Return the lowercase hex SHA-256 of the key cast to a string, or null for a null key."""
    return F.sha2(natural_key.cast("string"), 256)


def code_surrogate_key(code: Column, known_codes: Sequence[str]) -> Column:
    """Return the surrogate key of a code. Known codes are hashed once at planning time instead of per row."""
    known_keys = [
        F.when(code == known_code, surrogate_key(F.lit(known_code)))
        for known_code in known_codes
    ]
    return F.coalesce(*known_keys, surrogate_key(code))


def composite_key(*parts: Column | str) -> Column:
    """Return a surrogate key over multiple columns. Null parts are skipped, so the key is never null."""
    return surrogate_key(F.concat_ws(KEY_PART_SEPARATOR, *parts))
