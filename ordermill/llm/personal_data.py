"""Detect and mask personal data (PII).

Candidate spans are matched with regular expressions, validated with checksums and range checks, and
scored using the surrounding context words. Processing is partition-local and requires no shuffle.
"""

import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.detectors import DETECTORS, NEGATIVE_CONTEXT_WORDS, Detector

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double, is_base: boolean>>"
_SPAN_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    is_base: bool


def find_personal_data(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return one ``(doc_id, spans)`` row per document. Empty and null texts have no spans.

    A span is ``(kind, start, end, score, is_base)``, with code point offsets and an exclusive end. Spans are
    sorted by start, then by detector order. Base detectors report every validated span, including overlaps.
    Other spans are dropped if they score below ``min_score`` or are contained in an earlier detector's span.
    """

    @F.arrow_udf(_SPANS)
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, min_score, detectors),
            pa.list_(pa.struct(zip(_Span._fields, _SPAN_TYPES))),
        )

    return docs.select("doc_id", detect_spans_udf(text_or_empty()).alias("spans"))


def mask_personal_data(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's kind. Null texts stay null.
    """

    @F.arrow_udf("string")
    def mask_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _mask_spans,
                texts.to_pylist(),
                _detect_spans(texts, min_score, detectors),
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), mask_spans_udf(text_or_empty()))
    )


def _detect_spans(
    texts: pa.Array, min_score: float, detectors: Sequence[Detector]
) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{d.hint})" for d in detectors))
    )
    candidate_texts = texts.take(candidate_rows)
    for detector in detectors:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, detector.hint)
        ).to_pylist():
            spans = list(_find_validated_spans(texts[row].as_py(), detector))
            if not detector.is_base:
                spans = _drop_contained_spans(
                    [span for span in spans if span.score >= min_score],
                    spans_by_row[row],
                )
            spans_by_row[row] = sorted(
                spans_by_row[row] + spans, key=lambda span: span.start
            )
    return spans_by_row


def _find_validated_spans(text: str, detector: Detector) -> Iterator[_Span]:
    for match in regex.finditer(detector.pattern, text):
        if detector.confirms(match.group()):
            start, end = match.span()
            context = f"{text[max(start - _CONTEXT_CHARACTERS, 0) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
            words = set(regex.findall(r"\p{L}+", context.lower()))
            context_sign = bool(words.intersection(detector.context.split())) - bool(
                words & NEGATIVE_CONTEXT_WORDS
            )
            score = round(
                min(max(detector.score + _CONTEXT_WEIGHT * context_sign, 0.0), 1.0), 4
            )
            yield _Span(detector.kind, start, end, score, detector.is_base)


def _drop_contained_spans(
    spans: list[_Span], existing_spans: list[_Span]
) -> list[_Span]:
    running_max_end = [0]
    for span in existing_spans:
        running_max_end.append(max(running_max_end[-1], span.end))
    starts = [span.start for span in existing_spans]
    return [
        span
        for span in spans
        if running_max_end[bisect.bisect_right(starts, span.start)] < span.end
    ]


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
