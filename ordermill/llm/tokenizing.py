"""Encode batches of texts as token ids using the ``tokenizers`` library.

A byte-level BPE never merges across pre-tokenizer boundaries. Texts are split into pieces at a subset
of those boundaries and the ids of each distinct piece are cached, which gives the same ids as encoding
each full text at a fraction of the cost. Other tokenizer types fall back to encoding full texts.
"""

import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ordermill.llm import arrays

_SPACE = 32
_SLICE_BYTES = 1 << 19
_WORDS_PER_CALL = 256
_BATCH_BYTES = 8 << 20
_CACHE_BYTES = 6 << 20


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        # Each task has one core, and extra threads would each allocate their own buffers.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _token_lengths(config["model"]["vocab"])
            if _is_plain_byte_level(config)
            else None
        )
        self._known_pieces = pa.array([" "])
        self._known_ids = arrays.to_list_array(*self._encode_each(self._known_pieces))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(row slice, flattened token ids, per-text bounds)`` for consecutive slices of ``texts``."""
        for batch in arrays.text_slices(texts, _BATCH_BYTES):
            if self._token_bytes is None:
                yield batch, *self._encode_each(texts[batch])
            else:
                yield from self._encode_by_pieces(texts[batch], batch.start)
            pa.default_memory_pool().release_unused()

    def _encode_by_pieces(
        self, texts: pa.Array, row_offset: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        splits = [
            (rows, *self._pieces(texts[rows]))
            for rows in arrays.text_slices(texts, _SLICE_BYTES)
        ]
        piece_indices, encoded = self._look_up([pieces for _, pieces, _ in splits])
        for rows, pieces, text_bounds in splits:
            ids, piece_bounds = arrays.flatten_lists(
                encoded.take(piece_indices[: len(pieces)])
            )
            piece_indices = piece_indices[len(pieces) :]
            yield slice(
                row_offset + rows.start, row_offset + rows.stop
            ), ids, piece_bounds[text_bounds]

    def _look_up(self, pieces: list[pa.Array]) -> tuple[pa.ChunkedArray, pa.ListArray]:
        """Return each piece's dictionary index and the token ids for each index. Only cache misses are encoded."""
        num_cached = len(self._known_pieces)
        dict_encoded = pa.chunked_array(
            [self._known_pieces, *pieces]
        ).dictionary_encode()
        distinct_pieces = dict_encoded.chunks[-1].dictionary
        encoded = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(distinct_pieces[num_cached:])]
        )
        # Frequent pieces tend to appear early, so cache the first ones seen.
        cache_slice = next(arrays.text_slices(distinct_pieces, _CACHE_BYTES))
        self._known_pieces, self._known_ids = (
            distinct_pieces[cache_slice],
            encoded[cache_slice],
        )
        return (
            pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])[
                num_cached:
            ],
            encoded,
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split between texts, between an ASCII letter and non-letter ASCII, and between visible ASCII and a space."""
        data, bounds = arrays.to_utf8_buffers(texts)
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)) | (
            _is_visible(data[:-1]) & (data[1:] == _SPACE)
        )
        for row in np.flatnonzero(self._has_added_token(texts)):
            is_boundary[bounds[row] : bounds[row + 1]] = False
        is_boundary[bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        return _to_string_array(data, piece_bounds), np.searchsorted(
            piece_bounds, bounds
        )

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        has_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_token |= pc.match_substring_regex(texts, re.escape(token)).to_numpy(
                zero_copy_only=False
            )
        return has_token

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating them where possible to reduce tokenizer calls.

        Pieces that start with a space and end in visible ASCII are safe to concatenate, as BPE never merges them.
        """
        data, bounds = arrays.to_utf8_buffers(pieces)
        is_word = (
            (data[bounds[:-1]] == _SPACE)
            & _is_visible(data[bounds[1:] - 1])
            & ~self._has_added_token(pieces)
        )
        data, bounds = arrays.to_utf8_buffers(pieces.filter(is_word))
        ids, _ = self._encode_each(
            _to_string_array(data, np.append(bounds[:-1:_WORDS_PER_CALL], bounds[-1]))
        )
        word_ids = arrays.to_list_array(
            ids,
            np.searchsorted(arrays.lengths_to_bounds(self._token_bytes[ids]), bounds),
        )
        non_word_ids = arrays.to_list_array(*self._encode_each(pieces.filter(~is_word)))
        take_indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, non_word_ids]).take(take_indices)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, lengths = [np.empty(0, np.int32)], []
        for rows in arrays.text_slices(texts, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(np.fromiter(itertools.chain.from_iterable(ids), np.int32))
            lengths.extend(map(len, ids))
        return np.concatenate(chunks), arrays.lengths_to_bounds(lengths)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE over unmodified text, with every byte in exactly one token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            symbol in model["vocab"] for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _token_lengths(vocabulary: dict[str, int]) -> np.ndarray:
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > _SPACE) & (data < 127)


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
