"""Word shingling and Jaccard similarity thresholds for comparing texts."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm import arrays

# Bytes of text to shingle per batch.
SLICE_BYTES = 4 << 20
# Thresholds are rounded to six decimals so that comparisons use integer arithmetic and ties are exact.
_MILLION = 10**6


class ShingleSets(NamedTuple):
    """The sorted 64-bit hashes of each text's distinct shingles."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def nodes(self) -> np.ndarray:
        """A 64-bit fingerprint of each set. Equal sets have the same fingerprint."""
        return arrays.row_sums(self.shingles, self.bounds).view(np.int64)


class Similarity(NamedTuple):
    """Similarity criterion: the shingle size in ``words`` and the minimum Jaccard index, ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build each text's shingle set, lower-casing A-Z and splitting on ASCII whitespace.

        A text shorter than the shingle size yields one shingle, and a text with no words yields an empty set.
        """
        data, bounds = arrays.to_utf8_buffers(
            arrays.pad_texts(pc.ascii_lower(texts), " ")
        )
        starts, lengths = arrays.find_true_runs(~arrays.is_whitespace(data))
        word_bounds = np.searchsorted(starts, bounds)
        word_counts = np.diff(word_bounds)
        padded_counts = np.where(
            word_counts > 0, np.maximum(word_counts, self.words), 0
        )
        hashes = np.insert(
            arrays.hash_spans(data, starts, lengths),
            np.repeat(word_bounds[1:], padded_counts - word_counts),
            0,
        )
        shingle_counts = np.maximum(padded_counts - self.words + 1, 0)
        shingles = arrays.hash_windows(hashes, self.words)[
            arrays.concat_ranges(
                arrays.lengths_to_bounds(padded_counts)[:-1], shingle_counts
            )
        ]
        return _deduplicate_shingles(shingles, arrays.lengths_to_bounds(shingle_counts))

    def largest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that is similar to a set of ``size``, given ``overlap`` shared shingles."""
        scaled_threshold = round(self.threshold * _MILLION)
        return overlap * (_MILLION + scaled_threshold) // scaled_threshold - size


def _deduplicate_shingles(shingles: np.ndarray, bounds: np.ndarray) -> ShingleSets:
    for start, end in itertools.pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return ShingleSets(
        shingles[unique_indices], np.searchsorted(unique_indices, bounds)
    )
