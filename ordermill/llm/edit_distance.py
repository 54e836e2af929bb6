"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a built-in column expression.

A distance of at most k stays within k diagonals of the main one. Those 2k + 1 cells of a column of
the distance table are kept as bits of two integers, which say where the distance rises and falls
going down, and a few arithmetic operations move the whole band one column on.
"""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SUPPORTED_EDITS = 30

# Texts are compared in UTF-32, where any character is found without walking up to it.
_WIDTH = 4


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """The Levenshtein distance in code points if it is at most ``max_edits``, and else ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}, so that the band fits one integer"
        )
    pair = F.struct(
        F.encode(left, "UTF-32").alias("a"), F.encode(right, "UTF-32").alias("b")
    )
    pair = bind_once(
        pair, lambda texts: _strip_common_affix(texts.a, texts.b, at_end=False)
    )
    pair = bind_once(
        pair, lambda texts: _strip_common_affix(texts.a, texts.b, at_end=True)
    )
    distance = bind_once(
        pair, lambda texts: _banded_edit_distance(texts.a, texts.b, max_edits)
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) > max_edits, max_edits + 1
    ).otherwise(distance)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _strip_common_affix(a: Column, b: Column, at_end: bool) -> Column:
    """Both texts without their common start or end, which no cheapest edit touches. It is found by bisection."""

    def extend(length: Column, step: Column) -> Column:
        at = -(length + step) if at_end else length + 1
        fits = step <= F.least(F.length(a), F.length(b)) - length
        return F.when(
            fits & (F.substring(a, at, step) == F.substring(b, at, step)), length + step
        ).otherwise(length)

    def rests(length: Column) -> Column:
        start = F.lit(1) if at_end else length + 1
        rest_of_a, rest_of_b = (
            F.substring(text, start, F.length(text) - length) for text in (a, b)
        )
        return F.struct(rest_of_a.alias("a"), rest_of_b.alias("b"))

    steps = F.lit([_WIDTH << power for power in reversed(range(24))])
    return bind_once(F.aggregate(steps, F.lit(0), extend), rests)


def _banded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Bit ``k`` of a column stands for the row ``k - max_edits`` below the main diagonal."""
    band = (1 << 2 * max_edits + 1) - 1
    above = (1 << max_edits) - 1
    surplus = ((F.length(a) - F.length(b)) / _WIDTH).cast("int")

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        columns = {
            "rises": rises.cast("bigint"),
            "falls": falls.cast("bigint"),
            "distance": distance.cast("int"),
        }
        return F.struct(*[value.alias(name) for name, value in columns.items()])

    def equal_characters(at: Column) -> Column:
        def bit(number: int) -> Column:
            row = at + (number - max_edits) * _WIDTH
            is_equal = (row > 0) & (
                F.substring(a, row, _WIDTH) == F.substring(b, at, _WIDTH)
            )
            return F.when(is_equal, 1 << number).otherwise(0).cast("bigint")

        return functools.reduce(operator.add, map(bit, range(2 * max_edits + 1)))

    def advance(last: Column, at: Column) -> Column:
        def costless_diagonals(equal: Column) -> Column:
            carried = (equal.bitwiseAND(last.rises) + last.rises).bitwiseXOR(last.rises)
            return carried.bitwiseOR(equal).bitwiseOR(last.falls).bitwiseAND(band)

        def next_state(costless: Column) -> Column:
            gains = last.falls.bitwiseOR(F.bitwise_not(costless.bitwiseOR(last.rises)))
            losses = costless.bitwiseAND(last.rises)
            lower = F.shiftright(costless, 1)
            rises = losses.bitwiseOR(F.bitwise_not(lower.bitwiseOR(gains))).bitwiseAND(
                band
            )
            return state(
                rises,
                lower.bitwiseAND(gains),
                last.distance + 1 - F.getbit(costless, surplus + max_edits),
            )

        # The distance is followed along the diagonal of the last cell, where it never falls.
        moved = bind_once(
            bind_once(equal_characters(at), costless_diagonals), next_state
        )
        return F.when(last.distance > max_edits, last).otherwise(moved)

    first = state(F.lit(band ^ above), F.lit(above), F.abs(surplus))
    final = F.aggregate(
        F.sequence(F.lit(1), F.length(b), F.lit(_WIDTH)), first, advance
    )
    return F.when(F.length(b) == 0, F.abs(surplus)).otherwise(final.distance)
