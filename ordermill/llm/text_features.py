"""Language-agnostic document features for quality classification: character, word and repetition statistics."""

import itertools
import string

import numpy as np
import pyarrow as pa

from ordermill.llm import arrays

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "bracket_share": b"()[]{}<>",
    "symbol_share": b"#$%&*+/=@\\^_`|~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "top_line_share",
    "finished_line_share",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. All features are 0 for an empty text."""
    features = np.empty((len(texts), len(FEATURES)), np.float32)
    for rows in arrays.text_slices(texts):
        data, bounds = arrays.to_utf8_buffers(arrays.pad_texts(texts[rows], "\n"))
        columns = _byte_features(data, bounds) | _word_features(data, bounds)
        columns |= _line_features(data, bounds, columns["words"])
        features[rows] = np.column_stack([columns[name] for name in FEATURES])
    return features


def _byte_features(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            np.bincount(data[a + 1 : b - 1], minlength=256)
            for a, b in itertools.pairwise(bounds)
        ]
    )
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(shares * np.log2(np.where(counts > 0, shares, 1))).sum(axis=1)
    return {
        name: shares[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    } | {"byte_entropy": entropy}


def _word_features(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    starts, lengths = arrays.find_true_runs(~arrays.is_whitespace(data))
    word_bounds = np.searchsorted(starts, bounds)
    counts = np.diff(word_bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    hashes = arrays.hash_spans(data, starts, lengths)
    in_same_text = rows[2:] == rows[:-2]
    return {
        "words": counts,
        "mean_word_bytes": _row_means(lengths, word_bounds),
        "short_word_share": _row_means(lengths <= 3, word_bounds),
        "long_word_share": _row_means(lengths >= 20, word_bounds),
        **_repetition_features("word", rows, hashes, len(counts)),
        **_repetition_features(
            "trigram",
            rows[2:][in_same_text],
            arrays.hash_windows(hashes, 3)[in_same_text],
            len(counts),
        ),
    }


def _line_features(
    data: np.ndarray, bounds: np.ndarray, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    starts, lengths = arrays.find_true_runs((data != ord("\n")) & (data != ord("\r")))
    line_bounds = np.searchsorted(starts, bounds)
    line_counts = np.diff(line_bounds)
    rows = np.repeat(np.arange(len(line_counts)), line_counts)
    return {
        "words_per_line": word_counts / np.maximum(line_counts, 1),
        "finished_line_share": _row_means(
            np.isin(data[starts + lengths - 1], list(b'.!?"')), line_bounds
        ),
        **_repetition_features(
            "line", rows, arrays.hash_spans(data, starts, lengths), len(line_counts)
        ),
    }


def _row_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return arrays.row_sums(values, bounds) / np.maximum(np.diff(bounds), 1)


def _repetition_features(
    unit: str, rows: np.ndarray, hashes: np.ndarray, num_texts: int
) -> dict[str, np.ndarray]:
    """Compute each text's share of distinct units (words, trigrams or lines) and of its most frequent unit."""
    row_bits = num_texts.bit_length()
    runs = arrays.run_bounds(
        np.sort(rows.astype(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    )
    run_rows = rows[runs[:-1]]
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_counts, run_rows, np.diff(runs))
    unit_counts = np.maximum(np.bincount(rows, minlength=num_texts), 1)
    distinct_counts = np.bincount(run_rows, minlength=num_texts)
    return {
        f"distinct_{unit}_share": distinct_counts / unit_counts,
        f"top_{unit}_share": top_counts / unit_counts,
    }
