"""Detect credentials in text using only built-in Spark functions.

Three regex rules match secrets with a known format. Other secrets are detected by entropy: a sliding window scans each
long unbroken string, and the string is reported if the Shannon entropy of any window reaches the threshold for its
character class, unless it matches the allow-list.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import select_id_and_text
from touchline.llm.spans import find_spans, concat_and_sort_spans, let

RULE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}+"
_HEX_STRING_PATTERN = r"(?<![0-9a-f])[0-9a-f]{24,}+"
_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
# Longer candidates are processed in overlapping chunks to avoid holding the whole string as a character array.
_CHUNK_CHARS = 4096


@dataclass(frozen=True)
class CharacterClass:
    """Strings matching `pattern` are flagged if any `window` consecutive characters have at least `bits` of entropy."""

    pattern: str
    window: int
    bits: float


# Most specific class first. Each threshold is reached by about 99% of random 32-character strings in its class.
CHARACTER_CLASSES = (
    CharacterClass(r"^(?:[0-9a-f]+|[0-9A-F]+)$", window=20, bits=3.0),
    CharacterClass(r"^(?:[0-9a-z]+|[0-9A-Z]+)=*$", window=20, bits=3.55),
    CharacterClass(r"^", window=20, bits=3.8),
)

# High-entropy false positives: plain numbers, plain words, UUIDs, words joined into identifiers or paths, CamelCase
# names, alphabet or digit sequences, and documentation placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^[A-Z]?[a-z]+$|^[A-Z]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]{0,4}+(?:[/_-]++|$))++$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]{0,4}$",
    r"(?i:abcdefgh|01234567)",
    r"(?i:example|placeholder|changeme|dummy|redacted|xxxxxx)",
)


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the spans of the secrets in a non-null text, sorted by start and then by kind.

    The kinds are `assign` (a password, secret, token or API key assignment), `access` (a cloud access key id), `hex`
    (24 or more hexadecimal digits) and `entropy`, whose score is its maximum window entropy in bits per character.
    Spans of different kinds may overlap. The allow-list suppresses only `entropy` spans.
    """

    def score_assignment(match: Column) -> Column:
        return F.when(
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1))
            >= _MIN_ASSIGNED_LENGTH,
            1.0,
        )

    def score_entropy(match: Column) -> Column:
        value = match["value"]
        score = F.when(
            value.rlike("|".join(allow_list)) if allow_list else F.lit(False),
            F.lit(None),
        )
        for char_class in classes:
            score = score.when(
                value.rlike(char_class.pattern),
                _entropy_above_threshold(value, char_class),
            )
        return score

    return concat_and_sort_spans(
        [
            find_spans(text, "assign", _ASSIGNMENT_PATTERN, score_assignment),
            find_spans(text, "access", _ACCESS_KEY_PATTERN, lambda _: F.lit(1.0)),
            find_spans(text, "hex", _HEX_STRING_PATTERN, lambda _: F.lit(1.0)),
            find_spans(text, "entropy", _CANDIDATE_PATTERN, score_entropy),
        ]
    )


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secret_spans`, one row per input row.

    Null or empty text has no spans, and long texts are scanned in full in linear time. Null and duplicate ids are
    passed through. Empty input returns an empty result. Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", find_secret_spans(F.col("text"), classes, allow_list).alias("spans")
    )


def _entropy_above_threshold(value: Column, char_class: CharacterClass) -> Column:
    return let(
        max_window_entropy(value, char_class.window),
        lambda entropy: F.when(entropy >= char_class.bits, entropy),
    )


def max_window_entropy(value: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of an ASCII string.

    The result is null if the string is shorter than `window` characters.

    Given character counts c in the window, the entropy is log2(window) - sum(c log2 c) / window. Each step changes two
    counts and therefore two terms of that sum. The counts are encoded as the characters of a string, because Spark can
    replace a single character but has to rebuild an array element by element.
    """
    if not 1 <= window <= 127:
        raise ValueError(f"a window must hold 1 to 127 characters, not {window}")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def update_count(state: Column, char_code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = F.overlay(state["counts"], F.char(count + delta), char_code + 1)
            return make_state(
                counts,
                state["total"] + entropy_term(count + delta) - entropy_term(count),
                state["least"],
            )

        return let(
            F.ascii(F.substr(state["counts"], char_code + 1, F.lit(1))), apply_delta
        )

    def scan_windows(char_codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            def update_min_and_evict(state: Column) -> Column:
                updated_state = make_state(
                    state["counts"],
                    state["total"],
                    F.least(state["least"], state["total"]),
                )
                return F.when(i < window - 1, state).otherwise(
                    update_count(updated_state, char_codes[i - (window - 1)], -1)
                )

            return let(update_count(acc, char_codes[i], 1), update_min_and_evict)

        initial_state = make_state(
            F.lit("\0" * 128), F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(
            F.transform(char_codes, lambda _, i: i), initial_state, advance_window
        )["least"]

    def compute_min_total(data: Column) -> Column:
        def scan_chunk(offset: Column) -> Column:
            chunk = F.substr(data, offset + 1, F.lit(_CHUNK_CHARS + window - 1)).cast(
                "string"
            )
            return let(
                F.transform(F.split(chunk, ""), lambda character: F.ascii(character)),
                scan_windows,
            )

        return F.array_min(
            F.transform(
                F.sequence(F.lit(0), F.length(data), F.lit(_CHUNK_CHARS)), scan_chunk
            )
        )

    return F.log2(F.lit(window)) - let(value.cast("binary"), compute_min_total) / window
