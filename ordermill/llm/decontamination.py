"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Both sides are split into token windows in a literal view and a template view, and the windows are hash-joined.
A size-limited Bloom filter discards most non-matching document windows before the shuffle.
Windows that match at the same offset form an alignment, which is valid if its slots are consistent: the
item's names and units must map one-to-one to the document's. Numbers may change freely, since equal
numbers in a question are often coincidental. An alignment must also leave a few words unchanged, or any list
of names would match any other. A match is scored by the item tokens that valid alignments cover.

Duplicate items are indexed once. A text's matching windows and their relative positions are hashed into a
fingerprint (the ``quotation`` column), and texts with the same fingerprint are aligned once. An instruction
shared by many items and documents therefore costs O(items + documents) rather than O(items * documents).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.llm import arrays, templates
from ordermill.llm.corpus import select_with_doc_key, row_struct, text_or_empty
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize

# The Bloom filter has one 64-bit word per benchmark window, capped at 32 MB. Each window sets three bits of one word.
_MAX_FILTER_WORDS = 1 << 22
_BIT_FIELDS = (40, 46, 52)
_ITEM_COLUMNS = ("item_id", "item_hash", "item_copies", "item_tokens")
_WINDOW_COLUMNS = ("is_template", "window", "position", "slots")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting contamination.

    Attributes:
        window: window size in tokens. A shorter item forms a single window.
        min_tokens: minimum number of an item's tokens that must be covered; shorter items must be fully covered.
            Here and in ``window``, a placeholder counts as one token regardless of how many words it spans.
        shortest_item: minimum item length in tokens. Shorter or null items are ignored to avoid chance matches.
        min_unchanged: minimum number of terms in an alignment that must be the same word, name or unit on both
            sides. For very short alignments, a majority is enough.
    """

    window: int = 8
    min_tokens: int = 10
    shortest_item: int = 5
    min_unchanged: int = 3


class ContaminationMatches(NamedTuple):
    """Texts and the benchmark items they contain, linked by the ``quotation`` fingerprint.

    Attributes:
        texts: ``(text_hash, quotation)`` for each distinct text with a matching window, contaminated or not.
        items: one row per ``quotation`` and distinct matched item text. ``item_id`` is the smallest of the
            ``item_copies`` ids with that text, and ``matched_tokens`` of its ``item_tokens`` are covered.
            ``is_reparameterised`` is true if the template view covers tokens that the literal view does not.
    """

    texts: DataFrame
    items: DataFrame

    def by_text(self, *agg_exprs: Column) -> Lookup:
        """Aggregate the matched items of each contaminated text into a lookup keyed by ``text_hash``."""
        aggregated = Lookup.computed(
            self.items.groupBy("quotation").agg(*agg_exprs), ["quotation"]
        )
        return Lookup.computed(
            aggregated.join(self.texts, "inner").drop("quotation"), ["text_hash"]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> ContaminationMatches:
    """Find all items of ``benchmark`` (``item_id``, ``text``) that each text contains."""
    canonicaliser = templates.Canonicaliser()
    index = Lookup.computed(
        _extract_item_windows(benchmark, canonicaliser, config),
        ["is_template", "window"],
    )
    num_windows, widths = index.table.agg(
        F.count("*"), F.collect_set(F.size("item_slots"))
    ).first()
    texts = select_with_doc_key(docs, text_or_empty().alias("text")).drop("doc_id")
    candidates = _extract_windows(
        texts,
        canonicaliser,
        widths,
        _build_window_bloom_filter(index.table, num_windows),
    )
    matches = materialize(
        _fingerprint_matches(
            index.join(
                materialize(
                    candidates.select("text_hash", *_WINDOW_COLUMNS).distinct()
                ),
                "semi",
            )
        )
    )

    hits = index.join(matches.drop("text_hash").distinct(), "inner")
    covered_tokens = _consistent_alignments(hits, config.min_unchanged).select(
        "*", F.inline("covered")
    )
    coverage = covered_tokens.groupBy("quotation", *_ITEM_COLUMNS).agg(
        F.size(F.collect_set("token")).alias("matched_tokens"),
        F.size(F.collect_set(F.when(~F.col("is_template"), F.col("token")))).alias(
            "literal_tokens"
        ),
        F.size(F.collect_set(F.when(F.col("starts_term"), F.col("token")))).alias(
            "terms"
        ),
    )
    items = coverage.where(
        f"terms >= {config.min_tokens} OR matched_tokens = item_tokens"
    ).drop("terms")
    items = items.withColumn(
        "is_reparameterised", F.expr("literal_tokens < matched_tokens")
    ).drop("literal_tokens")
    return ContaminationMatches(
        matches.select("text_hash", "quotation").distinct(), items
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row ``(doc_id, contaminated, n_items, item_id, coverage, reparameterised)`` per document.

    The last three columns describe the item with the highest coverage, with ties broken by smallest id.
    For a clean document they are null, 0 and false.
    """
    shortfall = (1 - F.col("matched_tokens") / F.col("item_tokens")).alias("shortfall")
    best_match = F.min(F.struct(shortfall, "item_id", "is_reparameterised")).alias(
        "best"
    )
    contaminated = find_contamination(docs, benchmark, config).by_text(
        _item_count(), best_match
    )
    return contaminated.join(select_with_doc_key(docs)).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        coalesce_zero("n_items").alias("n_items"),
        "best.item_id",
        coalesce_zero(1 - F.col("best.shortfall")).alias("coverage"),
        F.col("best.is_reparameterised").eqNullSafe(True).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the rest unchanged."""
    contaminated = find_contamination(docs, benchmark, config).by_text(_item_count())
    return contaminated.join(select_with_doc_key(docs, row_struct()), "anti").select(
        "row.*"
    )


def _item_count() -> Column:
    return F.sum("item_copies").alias("n_items")


def _fingerprint_matches(matches: DataFrame) -> DataFrame:
    """Make positions relative to the first match in each view, and hash each text's windows into one fingerprint."""
    by_text = Window.partitionBy("text_hash")
    by_view = Window.partitionBy("text_hash", "is_template")
    rebased = matches.repartition("text_hash").withColumn(
        "position", F.col("position") - F.min("position").over(by_view)
    )
    return rebased.withColumn(
        "quotation", F.bit_xor(F.xxhash64(*_WINDOW_COLUMNS)).over(by_text)
    )


def _extract_windows(
    texts: DataFrame,
    canonicaliser: templates.Canonicaliser,
    widths: Sequence[int],
    window_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Explode each ``text`` into the windows selected by ``window_filter``, passing the other columns through."""
    passthrough_schema = texts.drop("text").schema

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], 1 << 19):
                for columns in templates.generate_windows(
                    canonicaliser.tokens(batch["text"][rows]), widths, window_filter
                ):
                    row_indices = columns.pop("row") + rows.start
                    yield pa.record_batch(
                        {
                            name: batch[name].take(row_indices)
                            for name in passthrough_schema.names
                        }
                        | columns
                    )

    window_ddl = (
        "is_template boolean, window bigint, position bigint, slots array<bigint>"
    )
    token_ddl = "terms bigint, tokens bigint, edges array<bigint>"
    return texts.mapInArrow(
        explode_batches,
        f"{passthrough_schema.toNullable().toDDL()}, {window_ddl}, {token_ddl}",
    )


def _extract_item_windows(
    benchmark: DataFrame, canonicaliser: templates.Canonicaliser, config: MatchConfig
) -> DataFrame:
    items = select_with_doc_key(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        text_or_empty().alias("text"),
    ).distinct()
    items = items.groupBy("text_hash", "text").agg(
        F.min("doc_id").alias("item_id"), F.count("*").alias("item_copies")
    )
    widths = range(min(config.shortest_item, config.window), config.window + 1)
    windows = _extract_windows(
        items, canonicaliser, widths, lambda hashes: np.arange(len(hashes))
    )
    windows = windows.where(F.size("slots") == F.least("terms", F.lit(config.window)))
    column_renames = {
        name: f"item_{name}" for name in ("position", "slots", "tokens", "edges")
    }
    return windows.drop("terms").withColumnsRenamed(
        {"text_hash": "item_hash"} | column_renames
    )


def _build_window_bloom_filter(
    windows: DataFrame, num_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter function that returns the indices of all hashes in ``windows``, with few false positives."""
    size = min(1 << num_windows.bit_length(), _MAX_FILTER_WORDS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(window, {shift}) & 63 AS int))"
            for shift in _BIT_FIELDS
        )
    )
    nonzero_words = (
        windows.groupBy(F.col("window").bitwiseAND(size - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def select_candidates(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        indices = np.flatnonzero(
            words[hashes & size - 1] >> (hashes >> _BIT_FIELDS[0] & 63) & 1 != 0
        )
        for shift in _BIT_FIELDS[1:]:
            indices = indices[
                words[hashes[indices] & size - 1] >> (hashes[indices] >> shift & 63) & 1
                != 0
            ]
        return indices

    return select_candidates


def _consistent_alignments(hits: DataFrame, min_unchanged: int) -> DataFrame:
    """Return alignments with one-to-one slots and enough unchanged words, each with its ``covered`` item tokens."""

    def union_arrays(values: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(values)))

    def annotate_token(token: Column) -> Column:
        return F.struct(
            token.alias("token"),
            F.array_contains("item_edges", token).alias("starts_term"),
        )

    def is_unchanged(_edge: Column, term_index: Column) -> Column:
        slot = F.get("item_slots", term_index)
        return (slot == F.get("slots", term_index)) & (slot != templates.ANY_NUMBER)

    tokens = F.transform(
        F.sequence(F.array_min("item_edges"), F.array_max("item_edges") - 1),
        annotate_token,
    )
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    alignments = hits.groupBy("quotation", *_ITEM_COLUMNS, "is_template", offset)
    slot_pairs = F.arrays_zip("item_slots", "slots")
    num_unchanged = F.size(union_arrays(F.filter("item_edges", is_unchanged))).alias(
        "unchanged"
    )
    alignments = alignments.agg(
        union_arrays(tokens).alias("covered"),
        union_arrays(slot_pairs).alias("pairs"),
        num_unchanged,
    )
    num_terms = F.size(F.filter("covered", lambda token: token.starts_term))
    alignments = alignments.where(
        (F.col("unchanged") >= min_unchanged) | (2 * F.col("unchanged") > num_terms)
    )
    # A mapping is one-to-one if each side has as many distinct values as there are distinct pairs.
    distinct_counts = [
        F.size(F.array_distinct(side)) for side in ("pairs.item_slots", "pairs.slots")
    ]
    return alignments.where(F.least(*distinct_counts) == F.size("pairs"))
