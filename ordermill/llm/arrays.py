"""Vectorized array helpers for processing batches of text.

A batch is a flat array with row offsets in ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes each to limit memory use. Texts are never split."""
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    return itertools.starmap(
        slice, itertools.pairwise(run_bounds(starts // size).tolist())
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row bounds of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pad_texts(texts: pa.Array, padding: str) -> pa.Array:
    """Pad both ends of each text so that no text is empty and no word spans a row boundary."""
    pad_scalar = pa.scalar(padding, texts.type)
    return pc.binary_join_element_wise(pad_scalar, pad_scalar, texts)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_bounds(lengths)[rows]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned 32-bit keys. Faster than ``argsort``."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).view(np.int64)


def find_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in the sorted ``known_hashes`` and return the indices of the matches in both arrays."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[known_hashes >> 44] = True
    candidates = np.flatnonzero(prefilter[(hashes >> 44).view(np.int64)])
    positions = np.searchsorted(known_hashes, hashes[candidates])
    is_match = known_hashes.take(positions, mode="clip") == hashes[candidates]
    return candidates[is_match], positions[is_match]


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row bounds of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), lengths_to_bounds(
        pc.list_value_length(column).to_numpy()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values. The mask must begin and end with false."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2] - edges[::2]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (chunks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    rows, chunk_idx = element_indices(extra_chunks)
    span_idx = long_spans[rows]
    offsets = 8 * chunk_idx + 8
    hashes[long_spans] += row_sums(
        splitmix64(
            hash_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        ),
        lengths_to_bounds(extra_chunks),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)
