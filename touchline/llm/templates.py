"""Canonicalise texts into templates in which numbers, names and units are replaced by typed slots.

"Tom ran 12 km" and "Mary Ann ran seven miles" both become `NAME ran NUMBER UNIT`. Case and punctuation are ignored,
except that an initial capital marks a name and an arithmetic operator between two numbers is kept as a token.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import hash_spans, mix64, sizes_to_offsets

LITERAL, NUMBER, NAME, UNIT, _COMMON = range(5)
_GAP, _LOWER, _UPPER, _DIGIT, _SINGLE, _SIGN = range(6)
# Unicode has no letters, digits or symbols beyond its first four planes.
_MAX_CODE_POINT = 0x3FFFF
_LEXICON_BITS = 16

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, currency and proportion. Alphabetic units also match with a trailing "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint quart cup
    second sec minute min hour hr h day week month year mph kph
    $ € £ ¥ cent dollar euro yen rupee peso % percent ° degree
"""
# Common sentence-initial words in English, German, French and Spanish that are never treated as names.
COMMON_WORDS = """
    a after all an and are as at be before but by calculate can choose compute did do does each every find for from
    given he her his how i if in is it its let no not of on or she so solve suppose that the their then there these
    they this to was we what when where which while who why with write you
    add convert divide evaluate multiply round simplify sort subtract
    am auf das dem den der die ein eine er es für im ist mit nicht sich sie und von wenn wer wie zu
    au avec combien dans de des du elle est et il la le les par pas pour quel quelle qui si sur un une
    al con cuál cuántos del el en las lo los para por que qué se su una y
"""


class TokenisedTexts(NamedTuple):
    """A batch of tokenised texts. `kinds` holds each token's slot type or `LITERAL`, and `values` its lower-case hash."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def shapes(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the placeholder hash for its kind."""
        return np.where(
            self.kinds == LITERAL,
            self.values,
            mix64(np.arange(UNIT + 1, dtype=np.uint64)).take(self.kinds),
        )


class Canonicaliser:
    """Converts texts to templates. Its lookup tables (about 1.4 MB) are built once and serialised with the tasks."""

    def __init__(self) -> None:
        characters = [chr(code_point) for code_point in range(_MAX_CODE_POINT + 1)]
        self._classes = np.array(
            [_character_class(character) for character in characters], np.uint8
        )
        self._folded = np.array(
            [ord(character.upper().lower()[0]) for character in characters], np.uint32
        )
        units = " ".join(
            f"{unit} {unit}s" if unit.isalpha() else unit for unit in UNIT_WORDS.split()
        )
        lexicon = {}
        for kind, words in (
            (UNIT, units),
            (NUMBER, NUMBER_WORDS),
            (_COMMON, COMMON_WORDS),
        ):
            lexicon.update(dict.fromkeys(self._tokens([words])[0].tolist(), kind))
        self._words = np.array(sorted(lexicon), np.uint64)
        self._word_kinds = np.array(
            [lexicon[word_hash] for word_hash in sorted(lexicon)], np.uint8
        )
        self._may_be_word = np.zeros(2**_LEXICON_BITS, bool)
        self._may_be_word[self._words.astype(np.uint16)] = True

    def read(self, texts: pa.Array) -> tuple[TokenisedTexts, TokenisedTexts]:
        """Return the texts as literal tokens and as templates, with adjacent slots of the same kind merged."""
        hashes, classes, starts, ends, offsets = self._tokens(texts.to_pylist())
        kinds = np.zeros(len(hashes), np.uint8)
        kinds[(classes[starts] == _UPPER) & (classes[starts + 1] == _LOWER)] = NAME
        kinds[classes[starts] == _DIGIT] = NUMBER
        candidates = np.flatnonzero(self._may_be_word[hashes.astype(np.uint16)])
        lexicon_indices = np.searchsorted(self._words[:-1], hashes[candidates])
        in_lexicon = self._words[lexicon_indices] == hashes[candidates]
        kinds[candidates[in_lexicon]] = self._word_kinds[lexicon_indices[in_lexicon]]
        kinds[kinds == _COMMON] = LITERAL

        is_continuation = np.zeros(len(hashes), bool)
        is_continuation[1:] = (
            (kinds[1:] == kinds[:-1])
            & (kinds[1:] != LITERAL)
            & (starts[1:] - ends[:-1] <= 1)
        )
        run_starts = np.flatnonzero(~is_continuation)
        merged_hashes = np.diff(
            np.cumsum(np.append(np.uint64(0), hashes))[
                np.append(run_starts, len(hashes))
            ]
        )
        templates = TokenisedTexts(
            kinds[run_starts], merged_hashes, np.searchsorted(run_starts, offsets)
        )
        return TokenisedTexts(np.zeros_like(kinds), hashes, offsets), templates

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the token hashes, character classes, token starts and ends, and per-text token offsets."""
        # Pad each text with two spaces so that neither tokens nor slots cross text boundaries.
        texts = [text.replace("ß", "ss") + "  " for text in texts]
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        classes = self._classes.take(code_points, mode="clip")
        digits = np.flatnonzero(classes == _DIGIT)
        digit_separators = (
            digits[
                (classes[digits + 2] == _DIGIT)
                & np.isin(code_points[digits + 1], list(b".,"))
            ]
            + 1
        )
        classes[digit_separators] = _DIGIT
        operators = np.flatnonzero(classes == _SIGN)
        left, right = (
            classes[
                operators + side * (1 + (code_points[operators + side] == ord(" ")))
            ]
            for side in (-1, 1)
        )
        classes[operators] = np.where(
            (left == _DIGIT) & (right == _DIGIT), _SINGLE, _GAP
        )

        caseless_classes = classes - (classes == _UPPER)
        is_boundary = np.ones(len(code_points), bool)
        is_boundary[1:] = (caseless_classes[1:] != caseless_classes[:-1]) | (
            caseless_classes[1:] == _SINGLE
        )
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries])
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]
        hashes = hash_spans(
            self._folded.take(code_points, mode="clip").tobytes(), 4 * starts, 4 * ends
        )
        return (
            hashes,
            classes,
            starts,
            ends,
            np.searchsorted(starts, sizes_to_offsets([len(text) for text in texts])),
        )


@cache
def shared_canonicaliser() -> Canonicaliser:
    return Canonicaliser()


def _character_class(character: str) -> int:
    """Classify a character. Unit symbols and letters of scripts written without spaces are single-character tokens."""
    category = unicodedata.category(character)
    if (
        category == "Sc"
        or character in "%°"
        or (category == "Lo" and unicodedata.east_asian_width(character) == "W")
    ):
        return _SINGLE
    if category == "Nd":
        return _DIGIT
    if category[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _SIGN if character in "+-*/^=<>×÷−" else _GAP
