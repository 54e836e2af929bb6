"""Generate sliding token windows over texts, both verbatim and as templates with typed placeholders.

A token is a run of letters, a number with its decimal marks, or one ideograph; case, punctuation and
spacing are ignored. The template view replaces numbers, number words, units and capitalised words
(possible names) with a placeholder for their type. Adjacent words of the same type, such as "Mary Jane"
or "twenty-five", are merged into one placeholder, and all spellings of a unit map to one canonical value.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermill.llm import arrays

# English number words, and common units of length, area, volume, mass, time, speed, temperature and currency.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units are comma-separated; alternative spellings of a unit are whitespace-separated.
UNITS = """
    mm millimeter millimeters millimetre millimetres, cm centimeter centimeters centimetre centimetres,
    m meter meters metre metres, km kilometer kilometers kilometre kilometres,
    inch inches, ft foot feet, yard yards, mile miles, acre acres, hectare hectares,
    ml milliliter milliliters millilitre millilitres, liter liters litre litres, gallon gallons, cup cups, pint pints,
    mg milligram milligrams, g gram grams, kg kilogram kilograms, ton tons, oz ounce ounces, lb lbs pound pounds,
    second seconds, minute minutes, hour hours, day days, week weeks, month months, year years,
    mph, kph, degree degrees, celsius, fahrenheit, percent,
    cent cents, dollar dollars, euro euros, yen, rupee rupees, peso pesos
""".split(",")

_SEPARATOR, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_WORD, _NUMBER, _NAME, _UNIT = range(4)
ANY_NUMBER = _NUMBER
# Words separated by one of these characters can be merged into the same placeholder.
_JOINERS = list(map(ord, " -'’"))


class Tokens(NamedTuple):
    """The tokens of a batch of texts.

    Attributes:
        hashes: the hash of each lower-cased token.
        values: the canonical value of each token: its hash or, for a unit, the hash of its first spelling.
        is_joined: whether the token is alphabetic and separated from the previous token by a single joiner.
    """

    hashes: np.ndarray
    values: np.ndarray
    types: np.ndarray
    is_joined: np.ndarray
    bounds: np.ndarray


class Canonicaliser:
    """Tokenizes texts using character and word lookup tables that are built once and sent to the tasks."""

    def __init__(self):
        characters = list(map(chr, range(1 << 16)))
        self._kinds = np.array(list(map(_classify_character, characters)), np.uint8)
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], "<u2"
        )
        entries = [(word, word, _NUMBER) for word in NUMBER_WORDS]
        entries += [
            (word, spellings[0], _UNIT)
            for spellings in map(str.split, UNITS)
            for word in spellings
        ]
        words, values, types = zip(*entries)
        words, values = (
            self._untyped(pa.array(texts)).hashes for texts in (words, values)
        )
        order = np.argsort(words)
        self._words = words[order]
        self._word_values = values[order]
        self._word_types = np.array(types)[order]

    def tokens(self, texts: pa.Array) -> Tokens:
        tokens = self._untyped(texts)
        token_idx, word_idx = arrays.find_hashes(tokens.hashes, self._words)
        tokens.values[token_idx], tokens.types[token_idx] = (
            self._word_values[word_idx],
            self._word_types[word_idx],
        )
        return tokens

    def _untyped(self, texts: pa.Array) -> Tokens:
        """Tokenize texts, inferring types from characters alone without looking up number words or units."""
        encoded = [f" {text} ".encode("utf-16-le") for text in texts.to_pylist()]
        codes = np.frombuffer(b"".join(encoded), "<u2").astype(np.intp)
        kinds = self._kinds[codes]
        lower = self._lower[codes]
        digit_positions = np.flatnonzero(kinds == _DIGIT)
        between_digits = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
        kinds[between_digits[np.isin(codes[between_digits], list(b".,"))]] = _DIGIT

        edges = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _IDEOGRAPH)) + 1
        )
        start_edge_idx = np.flatnonzero(kinds[edges] != _SEPARATOR)
        starts = edges[start_edge_idx]
        ends = edges[start_edge_idx + 1]
        hashes = arrays.hash_spans(
            lower.view(np.uint8), 2 * starts, 2 * (ends - starts)
        )
        types = np.where(
            lower[starts] != codes[starts], np.uint8(_NAME), np.uint8(_WORD)
        )
        types[kinds[starts] == _DIGIT] = _NUMBER
        is_joined = (
            (starts - np.roll(ends, 1) == 1)
            & np.isin(codes[starts - 1], _JOINERS)
            & (types != _NUMBER)
        )
        bounds = np.searchsorted(
            starts, arrays.lengths_to_bounds(list(map(len, encoded))) // 2
        )
        return Tokens(hashes, hashes.copy(), types, is_joined, bounds)


def generate_windows(
    tokens: Tokens,
    widths: Sequence[int],
    select_starts: Callable[[np.ndarray], np.ndarray],
) -> Iterator[dict]:
    """Yield column batches of the verbatim and template windows that ``select_starts`` selects by hash.

    Each view is a sequence of terms, where a term is a token or a placeholder for one or more tokens.
    ``position`` and ``terms`` are measured in terms. ``tokens`` is the text's token count, and ``edges`` holds
    the token offset at which each term of the window starts, followed by the end offset of the last term.
    ``slots`` holds the value of each name and unit in a template window, ``ANY_NUMBER`` for a number and 0 for a
    plain word. A multi-word placeholder uses its last word's value, since the first may be capitalised only because
    it starts a sentence. Placeholder-only windows are dropped, since they would match anywhere in any similar list.
    """
    for is_template in (False, True):
        types = tokens.types * is_template
        is_continuation = (
            tokens.is_joined & (types != _WORD) & (types == np.roll(types, 1))
        )
        edges = np.flatnonzero(np.append(~is_continuation, True))
        terms = np.where(types == _WORD, tokens.hashes, types)[~is_continuation]
        bounds = edges.searchsorted(tokens.bounds)
        for width in widths:
            window_hashes = arrays.hash_windows(terms, width)
            starts = select_starts(window_hashes)
            rows = np.searchsorted(bounds, starts, "right") - 1
            window_edges = edges[starts[:, None] + np.arange(width + 1)]
            is_valid = (starts + width <= bounds[rows + 1]) & (
                types[window_edges[:, :-1]] == _WORD
            ).any(axis=1)
            starts = starts[is_valid]
            rows = rows[is_valid]
            window_edges = window_edges[is_valid]
            last_words = window_edges[:, 1:] - 1
            slot_types = types[last_words]
            yield {
                "row": rows,
                "is_template": np.full(len(rows), is_template),
                "window": window_hashes[starts].view(np.int64),
                "position": starts - bounds[rows],
                "slots": _matrix_to_lists(
                    np.where(
                        slot_types >= _NAME,
                        tokens.values[last_words].view(np.int64),
                        slot_types,
                    )
                ),
                "terms": np.diff(bounds)[rows],
                "tokens": np.diff(tokens.bounds)[rows],
                "edges": _matrix_to_lists(window_edges - tokens.bounds[rows, None]),
            }


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return (
        _DIGIT if category == "Nd" else _LETTER if category[0] in "LM" else _SEPARATOR
    )
