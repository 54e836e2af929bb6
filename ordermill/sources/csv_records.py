"""Parallel reader for multiline CSV records, using multiple tasks per file.

A newline terminates a record unless it is inside a quoted value. A quote opens a value only at the start of
a field; elsewhere, as in ``27" screen``, it is a literal character. A first pass computes each split's final quote
state for both possible initial states. Composing these transitions tells each task whether its split starts inside
a quoted value. Tasks then assemble records locally. Only fragments of records that cross splits are shuffled.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.operators.lookup import Lookup, estimate_memory_bytes
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT = ["file", "split"]

# Escaped (doubled) quotes do not affect the quote state. Once they are removed, these patterns match lines
# that end inside a quoted value, when starting outside and inside one respectively.
_FIELDS_PATTERN = '(?:(?:"[^"]*")?(?:[^",][^,]*)?,)*'
_OPENS_QUOTE_PATTERN = f'^{_FIELDS_PATTERN}"[^"]*$'
_STAYS_IN_QUOTE_PATTERN = f'^(?:[^"]*"[^,]*,{_FIELDS_PATTERN}")?[^"]*$'


def leaves_quote_open(line: Column) -> Column:
    """Check whether a record starting on this line continues on the next line."""
    return line.contains('"') & F.replace(line, F.lit('""')).rlike(_OPENS_QUOTE_PATTERN)


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one ``value`` per record, including headers, without the line terminator. Raise on an unclosed quote."""
    lines = spark.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )
    states = _resolve_split_states(lines)
    # A split missing from the first pass has no quote state, so its records would be assembled incorrectly.
    in_quotes = F.coalesce(
        "starts_inside",
        F.raise_error("the files or their splits changed while they were read"),
    )
    lines = _with_quote_states(lines, states).select(
        *_SPLIT, in_quotes.alias("starts_inside"), "ends_inside", "value"
    )
    records = _pieces(lines).where("begins AND ends").select("value")
    if not states.table.where("ends_inside").isEmpty():
        fragments = _pieces(lines.where("starts_inside OR ends_inside")).where(
            "NOT (begins AND ends)"
        )
        records = records.union(materialize(_reassemble_records(fragments)))
    record = F.col("value")
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records.select(stripped.alias("value"))


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Slice a task's record batches at split boundaries and group the slices by split."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_boundary = np.any(
                [np.diff(batch[name].to_numpy()) != 0 for name in _SPLIT], axis=0
            )
            for start, end in itertools.pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                yield batch[start:end]

    return itertools.groupby(
        slice_batches(), lambda batch: [batch[name][0].as_py() for name in _SPLIT]
    )


def _quote_states_after_lines(lines: pa.Array) -> np.ndarray:
    """Return whether a quote is open after each line. Row 0 assumes starting outside quotes, row 1 inside."""
    stripped = pc.replace_substring(lines.cast(pa.large_binary()), '""', "")
    opens, stays = (
        np.asarray(pc.match_substring_regex(stripped, pattern))
        for pattern in (_OPENS_QUOTE_PATTERN, _STAYS_IN_QUOTE_PATTERN)
    )
    # A line with the same result for both initial states resets the state. Other lines preserve or toggle it.
    flips = np.cumsum(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset < 0, [[0], [1]], opens[last_reset] + flips[last_reset])
        + flips
    ) % 2


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside quotes when starting outside (``opens``) and inside (``stays``)."""
    for split, split_batches in _group_by_split(batches):
        states = np.arange(2)
        for batch in split_batches:
            states = _quote_states_after_lines(batch["value"])[states, -1]
        yield pa.record_batch(
            [[value] for value in (*split, *map(bool, states))],
            [*_SPLIT, "opens", "stays"],
        )


def _resolve_split_states(lines: DataFrame) -> Lookup:
    """Determine whether each split starts and ends inside quotes, composing transitions as for individual lines."""
    quoted_lines = lines.withColumn(
        "value", F.when(F.col("value").contains('"'), F.col("value")).otherwise("")
    )
    transitions = quoted_lines.mapInArrow(
        _compute_split_transitions,
        "file bigint, split bigint, opens boolean, stays boolean",
    )
    window = Window.partitionBy("file").orderBy("split")
    transitions = transitions.withColumn(
        "flips", F.count_if(F.expr("opens AND NOT stays")).over(window)
    )
    offset = F.last(
        F.expr("IF(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(window)
    states = transitions.withColumn(
        "ends_inside", (coalesce_zero(offset) + F.col("flips")) % 2 == 1
    ).select(
        *_SPLIT,
        F.lag("ends_inside", default=False).over(window).alias("starts_inside"),
        "ends_inside",
        (F.col("ends_inside") & F.lead("split").over(window).isNull()).alias(
            "stays_open"
        ),
    )
    states, metrics = materialize_with_metrics(
        states, size=estimate_memory_bytes(states), open=F.count_if("stays_open")
    )
    if metrics["open"]:
        raise ValueError("a quote is still open at the end of a CSV file")
    return Lookup(states.drop("stays_open"), _SPLIT, metrics["size"])


def _with_quote_states(lines: DataFrame, states: Lookup) -> DataFrame:
    """Join quote states, keeping splits contiguous and ordered. Only a shuffle join needs a re-sort."""
    if states.is_small:
        return states.join(lines)
    numbered = lines.withColumn("position", F.monotonically_increasing_id())
    return (
        states.join(numbered)
        .repartition(*_SPLIT)
        .sortWithinPartitions(*_SPLIT, "position")
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Concatenate each split's lines into fragments, flagging whether each ``begins`` and ``ends`` a record."""

    def build_batch(split, values, begins: bool, ends: bool) -> pa.RecordBatch:
        is_continuation = (np.arange(len(values)) == 0) & (not begins)
        constant_columns = [np.full(len(values), value) for value in (*split, ends)]
        return pa.record_batch(
            [*constant_columns, ~is_continuation, values],
            [*_SPLIT, "ends", "begins", "value"],
        )

    def concat_lines(batches):
        for split, split_batches in _group_by_split(batches):
            pending, begins, in_quotes = [], None, None
            for batch in split_batches:
                if in_quotes is None:
                    in_quotes = batch["starts_inside"][0].as_py()
                    begins = not in_quotes
                quote_states = _quote_states_after_lines(batch["value"])[int(in_quotes)]
                values = pa.concat_arrays([*pending, batch["value"]])
                offsets = np.append(
                    0, np.flatnonzero(quote_states == 0) + 1 + len(values) - len(batch)
                )
                if len(offsets) > 1:
                    records = pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), values
                    )
                    yield build_batch(
                        split,
                        pc.binary_join(records, pa.scalar("\n", values.type)),
                        begins,
                        ends=True,
                    )
                    begins = True
                pending = [values[offsets[-1] :]]
                in_quotes = quote_states[-1]
            if in_quotes:
                yield build_batch(
                    split,
                    pa.array(["\n".join(pending[0].to_pylist())], values.type),
                    begins,
                    ends=False,
                )

    return lines.mapInArrow(
        concat_lines,
        "file bigint, split bigint, ends boolean, begins boolean, value string",
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate each record's fragments. There are at most two per split, so the window stays small."""
    window = Window.partitionBy("file").orderBy("split", "begins")
    numbered = fragments.withColumn("record", F.count_if("begins").over(window))
    ordered = F.sort_array(F.collect_list(F.struct("split", "value")))
    return (
        numbered.groupBy("file", "record")
        .agg(F.array_join(ordered["value"], "\n").alias("value"))
        .select("value")
    )
