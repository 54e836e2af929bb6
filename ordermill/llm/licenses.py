"""License scanning as an exact set-containment join between blocks of text and license notices.

A block matches a notice if it contains a given fraction of the notice's distinct words. Blocks are twice as
long as the longest notice and overlap by half, so a notice always fits within one block regardless of line
breaks. Words are ordered by corpus frequency, and only the rarest few of each notice are
indexed (prefix filter). Candidates then pass a length and a positional filter before their overlap is
computed (Xiao, Wang, Lin and Yu, 2008). Only built-in Spark functions are used, and no text is shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_of
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.license_notices import NOTICES, PHRASES
from ordermill.sources.scratch import materialize

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MENTION_SCORE = 0.5


class _Template(NamedTuple):
    """A notice's distinct words, rarest first, and the minimum overlap required for a match."""

    label: str
    words: list[str]
    needed: int

    @property
    def prefix(self) -> list[str]:
        """The prefix-filter words. A block must contain at least one to reach the minimum overlap."""
        return self.words[: len(self.words) - self.needed + 1]


class _TemplateIndex(NamedTuple):
    """All notice templates and their vocabulary, sorted by ascending corpus frequency."""

    each: Sequence[_Template]
    vocabulary: list[str]


def scan_licenses(
    docs: DataFrame,
    min_containment: float = 0.9,
    notices: Mapping[str, str] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per document with the licenses it mentions or quotes.

    ``n_words`` is the word count. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` give the count,
    first and last zero-based word offsets, and labels of the ``phrases`` matches. ``labels`` adds the labels of
    matching ``notices``. ``score`` is their highest containment, 0.5 if only a phrase matches, and 0 otherwise.
    Labels are distinct, sorted and comma-separated. An empty or null text has no words and no labels.
    """
    templates = _build_template_index(docs, notices, Fraction(str(min_containment)))
    stride = max(len(_split_words(notice)) for notice in notices)
    tokenized = docs.select("doc_id", F.array_remove(_pieces(), "").alias("words"))
    scanned = tokenized.select(
        "doc_id",
        F.monotonically_increasing_id().alias("number"),
        F.size("words").cast("bigint").alias("n_words"),
        _find_mentions(phrases).alias("mentions"),
        _candidate_blocks(templates, stride).alias("blocks"),
    )
    scanned = materialize(scanned)
    mention_labels = F.col("mentions.label")
    return scanned.join(_match_templates(scanned, templates), "number", "left").select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").cast("bigint").alias("first_word"),
        F.array_max("mentions.word").cast("bigint").alias("last_word"),
        _format_labels(mention_labels).alias("base_labels"),
        _format_labels(
            F.coalesce(F.concat(mention_labels, "quoted"), mention_labels)
        ).alias("labels"),
        F.coalesce(
            "best", F.when(F.size("mentions") > 0, _MENTION_SCORE), F.lit(0.0)
        ).alias("score"),
    )


def _pieces() -> Column:
    return F.split(F.lower(text_or_empty()), _SEPARATORS)


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.lower()) if word]


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _build_template_index(
    docs: DataFrame, notices: Mapping[str, str], min_containment: Fraction
) -> _TemplateIndex:
    """Build the template index. Only notice words can contribute to an overlap, so only their counts are collected."""
    word_sets = [
        (label, set(_split_words(notice))) for notice, label in notices.items()
    ]
    notice_words = sorted(set().union(*(words for _, words in word_sets)))
    occurrences = docs.select(F.explode(_pieces()).alias("word")).where(
        F.col("word").isin(notice_words)
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    vocabulary = sorted(notice_words, key=lambda word: counts.get(word, 0))
    templates = [
        _Template(
            label,
            sorted(words, key=vocabulary.index),
            math.ceil(min_containment * len(words)),
        )
        for label, words in word_sets
    ]
    return _TemplateIndex(templates, vocabulary)


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Return an array of ``(word, label)`` structs with the start offset and label of each phrase match."""

    def match_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda start: all_of(
                F.get("words", start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        )
        matches = F.transform(
            starts,
            lambda start: F.struct(start.alias("word"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains("words", phrase[-1]), matches).otherwise(
            F.array()
        )

    return F.concat(
        *[
            match_phrase(_split_words(phrase), label)
            for phrase, label in phrases.items()
        ]
    )


def _candidate_blocks(templates: _TemplateIndex, stride: int) -> Column:
    """Return the blocks that contain a prefix word, each reduced to its vocabulary words, rarest first."""
    prefix_words = F.lit(
        sorted({word for template in templates.each for word in template.prefix})
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
    )
    blocks = F.transform(starts, lambda start: F.slice("words", start, 2 * stride))
    candidates = F.filter(blocks, lambda block: F.arrays_overlap(block, prefix_words))
    ordered = F.transform(
        candidates, lambda block: F.array_intersect(F.lit(templates.vocabulary), block)
    )
    return F.when(F.arrays_overlap("words", prefix_words), ordered)


def _match_templates(scanned: DataFrame, templates: _TemplateIndex) -> DataFrame:
    """Return the matched labels (``quoted``) and highest containment (``best``) for each row with a match."""
    entries = [
        {"word": word, "rest": len(template.words) - position, **template._asdict()}
        for template in templates.each
        for position, word in enumerate(template.prefix)
    ]
    rows = [
        F.struct(*[F.lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    # Safe to broadcast: the index size depends only on the notices, not on the corpus.
    index = F.broadcast(scanned.sparkSession.range(1).select(F.inline(F.array(*rows))))
    blocks = scanned.select("number", F.explode("blocks").alias("block"))
    probes = blocks.select("*", F.posexplode("block").alias("place", "word"))

    length_filter = F.size("block") >= F.col("needed")
    positional_filter = F.least(F.size("block") - F.col("place"), "rest") >= F.col(
        "needed"
    )
    candidates = probes.join(index, "word").where(length_filter & positional_filter)
    verified = candidates.withColumn(
        "shared", F.size(F.array_intersect("block", "words"))
    ).where("shared >= needed")
    max_containment = F.max(F.col("shared") / F.size("words")).alias("best")
    return verified.groupBy("number").agg(
        F.collect_set("label").alias("quoted"), max_containment
    )
