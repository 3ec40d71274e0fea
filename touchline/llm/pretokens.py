"""Split texts into pre-tokens and cache the tokenizer's output for each.

A BPE tokenizer never merges across pre-token boundaries, so a text's tokens are the concatenated tokens of its
pre-tokens. Most pre-tokens recur, and a cache lookup is far cheaper than re-encoding.
"""

import json
import os
import re
import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from touchline.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    mask_low_bytes,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
)

KEY_BYTES = 15

# The pre-tokenization pattern of lowercasing word BPE tokenizers, and the normalization steps that precede it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_BPE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]

# UTF-8 continuation bytes that are never the last byte of a whitespace character.
_NON_SPACE_CONTINUATION_BYTES = set(range(0x80, 0xC0)) - {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# Matches pieces with no digits or trailing whitespace. An adjacent digit always forms a separate pre-token.
_PLAIN_WORDS_PATTERN = r"^(\s*[\pL\pP])+$"
_WORD_SEPARATOR = "0"

# Latin-1 letters, which Unicode normalization leaves unchanged. The non-ASCII ones share the same UTF-8 lead byte.
_LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LATIN_LEAD_BYTE = 0xC3
_MATH_SIGN_TRAIL_BYTES = list("×÷".encode()[1::2])
_ASCII_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\r", b"   "))
)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition from a `tokenizers` JSON file. Relative paths resolve against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class Pretokens:
    """A batch of texts split into pieces. Text `i` consists of the pieces `offsets[i]:offsets[i + 1]`."""

    def __init__(
        self, raw: bytes, text_offsets: np.ndarray, boundary_table: np.ndarray
    ):
        data = np.frombuffer(raw, np.uint8).astype(np.uint16)
        trail_positions = np.flatnonzero(data == _LATIN_LEAD_BYTE) + 1
        data[
            trail_positions[~np.isin(data[trail_positions], _MATH_SIGN_TRAIL_BYTES)]
        ] = ord("a")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = boundary_table.take(data[:-1] << 8 | data[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.pieces = to_binary_array(raw, boundaries)
        self.offsets = np.searchsorted(boundaries, text_offsets)

    def distinct(self, indices: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the pieces at `indices`, returning the distinct pieces and each one's dictionary index."""
        encoded = self.pieces.take(indices).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def pack_piece_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece's bytes and length into two uint64s. Pieces longer than `KEY_BYTES` share a sentinel length."""
    raw, offsets = flatten_bytes(pieces)
    windows = sliding_uint64(raw)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = mask_low_bytes(windows[starts], lengths)
    keys[:, 1] = mask_low_bytes(windows[starts + 8], lengths - 8) << np.uint64(
        8
    ) | lengths.astype(np.uint64)
    return keys


class PieceTable:
    """A fixed-size, direct-mapped hash table from pieces of up to `KEY_BYTES` bytes to values.

    Keys contain the full piece, so there are no false hits. Each piece maps to one slot, and a later insert into that
    slot evicts it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def empty(cls, slot_bits: int, value_type: np.dtype) -> "PieceTable":
        return cls(
            np.zeros((2**slot_bits, 2), np.uint64), np.zeros(2**slot_bits, value_type)
        )

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value for each key and the indices of the misses, whose values are undefined."""
        slots = self._slots(keys)
        differences = self.keys.take(slots, axis=0) ^ keys
        return self.values.take(slots, axis=0), np.flatnonzero(
            differences[:, 0] | differences[:, 1]
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert the pieces of at most `KEY_BYTES` bytes. If several in the batch collide, the first is kept."""
        cacheable = np.flatnonzero(keys[:, 1].astype(np.uint8) <= KEY_BYTES)
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        self.keys[slots], self.values[slots] = (
            keys[cacheable[first_indices]],
            values[cacheable[first_indices]],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mix64(combine_hashes(keys[:, 1], keys[:, 0])).view(np.int64) & (
            len(self.keys) - 1
        )


class PieceEncoder:
    """Wraps a tokenizer with truncation and padding disabled. For unsupported pipelines, each text is a single piece."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(definition)
        self._steps = _supported_pretokenizer_steps(parsed)
        self._specials = [token["content"].encode() for token in parsed["added_tokens"]]
        self._cuts = _build_boundary_table(self._specials) & bool(self._steps)
        # Maps a regex to the encoder that is valid for matching pieces, ordered from fastest to slowest.
        self._routes = {}
        if self._steps == _WORD_BPE_STEPS and self._tokenizer.model.end_of_word_suffix:
            self._routes[f"^ *{_LATIN_LETTER_PATTERN}+$"] = _LatinWordEncoder(
                self._tokenizer
            ).encode
        if self._steps:
            self._routes[_PLAIN_WORDS_PATTERN] = self._encode_words
        self._routes[""] = self._encode_each

    def id_count(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def cut(self, texts: pa.Array) -> Pretokens:
        raw, offsets = flatten_bytes(texts)
        return Pretokens(
            self._folded(raw) if self._steps == _WORD_BPE_STEPS else raw,
            offsets,
            self._cuts,
        )

    def _folded(self, raw: bytes) -> bytes:
        """Lowercase A-Z and replace tabs and line breaks with spaces, as the tokenizer will, to get more cache hits."""
        data = np.frombuffer(raw, np.uint8)
        folded = bytearray(raw.translate(_ASCII_FOLD_TABLE))
        # Whether a letter composes with a following combining mark can depend on its case.
        before_marks = np.flatnonzero(data[1:] > _LATIN_LEAD_BYTE)
        np.frombuffer(folded, np.uint8)[before_marks] = data[before_marks]
        return (
            bytes(folded)
            if all(
                folded.count(special) == raw.count(special)
                for special in self._specials
            )
            else raw
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece."""
        pieces = pieces.cast(pa.string())
        strings = pieces.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(pieces), np.int64)
        remaining, encoded = np.arange(len(pieces)), []
        for pattern, encode_fn in self._routes.items():
            is_match = pc.match_substring_regex(
                pieces.take(remaining), pattern
            ).to_numpy(zero_copy_only=False)
            matched = remaining[is_match]
            remaining = remaining[~is_match]
            matched_ids, counts[matched] = encode_fn(strings[matched].tolist())
            encoded.append((matched, matched_ids))
        offsets = sizes_to_offsets(counts)
        ids = np.empty(offsets[-1], np.uint32)
        for matched, matched_ids in encoded:
            ids[concat_ranges(offsets[matched], counts[matched])] = matched_ids
        return ids, counts

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return np.array(encoding.ids, np.uint32), counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as a single delimited text, at about half the cost of encoding them individually."""
        ids = _encode_text(self._tokenizer, _WORD_SEPARATOR.join([*words, ""]))
        is_separator = ids == ids[-1:]
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


class _LatinWordEncoder:
    """Encodes single words directly with a word BPE model, using a precomputed character map for preprocessing."""

    def __init__(self, tokenizer: Tokenizer):
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )[0][0]
            for letter in re.findall(
                _LATIN_LETTER_PATTERN, bytes(range(256)).decode("latin-1")
            )
        }
        suffix = tokenizer.model.end_of_word_suffix
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_text(self._merges, " ".join(words).translate(self._spelling))
        return ids, np.diff(
            np.flatnonzero(np.isin(ids, self._last_ids, kind="table")), prepend=-1
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def get_worker_state(
    broadcast: Broadcast, cache_bits: int, value_type: np.dtype
) -> tuple[PieceEncoder, PieceTable]:
    """Return the encoder for a broadcast dictionary's `definition` and a cache, both created once per Python worker.

    They are stored in the worker's local copy of that dictionary, which persists across tasks.
    """
    state = broadcast.value
    if "encoder" not in state:
        state.update(
            cache=PieceTable.empty(cache_bits, value_type),
            encoder=PieceEncoder(state["definition"]),
        )
    return state["encoder"], state["cache"]


def _build_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a pre-token boundary between them, in any context.

    The rules rely only on Latin-1, so they hold for every Unicode version; the tokenizer handles the remaining splits.
    """
    boundary_table = np.zeros((256, 256), bool)

    def mark_boundaries(before: Iterable[int], after: Iterable[int]) -> None:
        boundary_table[np.ix_(list(before), list(after))] = True

    letters, digits, punctuation, whitespace = (
        chars.encode()
        for chars in (
            string.ascii_letters,
            string.digits,
            string.punctuation,
            string.whitespace,
        )
    )
    mark_boundaries(letters, digits + punctuation + whitespace)
    mark_boundaries(digits, letters + punctuation + whitespace)
    mark_boundaries(punctuation, digits + whitespace)
    mark_boundaries(punctuation.replace(b"'", b""), letters)
    mark_boundaries(_NON_SPACE_CONTINUATION_BYTES, whitespace)
    for special in special_tokens:
        boundary_table[list(special[:-1]), list(special[1:])] = False
    return boundary_table


def _supported_pretokenizer_steps(definition: dict) -> list[dict] | None:
    """Return the normalizer and pre-tokenizer steps, or None if the tokenizer is unsupported.

    A supported tokenizer has a known pipeline, no BPE dropout, and only plain `<...>` markers as added tokens.
    """
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if definition[stage]:
            steps += definition[stage].get(sequence_key, [definition[stage]])
    steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_unsupported = definition["model"].get("dropout") or any(
        any(map(token.get, token_options))
        or not re.fullmatch("<[a-z|/_]+>", token["content"])
        for token in definition["added_tokens"]
    )
    return (
        steps
        if steps in (_BYTE_LEVEL_STEPS, _WORD_BPE_STEPS) and not is_unsupported
        else None
    )
