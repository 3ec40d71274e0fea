"""Document-level features that distinguish prose from lists, all-caps text, markup and repetition.

They apply to any script that separates words with spaces.
"""

import string

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    WordSpans,
    hash_spans,
    hash_windows,
    sizes_to_offsets,
    concat_ranges,
    sort_unique_per_group,
)

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_marks": _PUNCTUATION.encode(),
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION.encode()),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])

# Except for the size, mean lengths and entropy, each is a fraction of the text's bytes, words, word trigrams or lines.
STATISTICS = (
    *_BYTE_CLASSES,
    "log_bytes",
    "byte_entropy",
    "log_word_length",
    "short_words",
    "long_words",
    "words_opening_with_letter",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "log_line_length",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Texts must be non-null, and an empty text yields all zeros."""
    words = WordSpans(texts)
    data = np.frombuffer(words.raw, np.uint8)
    text_offsets = words.text_offsets.tolist()
    histogram = np.array(
        [
            np.bincount(data[start : end - 1], minlength=256)
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
    )
    num_bytes = histogram.sum(axis=1)
    byte_freqs = histogram / np.maximum(num_bytes, 1)[:, None]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.offsets]) / np.maximum(
            words.counts, 1
        )

    word_lengths = words.ends - words.starts
    word_hashes = words.hashes()
    repeats_previous = np.zeros(len(word_hashes) + 1, bool)
    repeats_previous[1:-1] = word_hashes[1:] == word_hashes[:-1]
    repeats_previous[words.offsets] = False
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigram_hashes = hash_windows(word_hashes, 3)[
        concat_ranges(words.offsets[:-1], trigram_counts)
    ]

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    is_nonempty = line_starts < line_ends
    line_starts = line_starts[is_nonempty]
    line_ends = line_ends[is_nonempty]
    line_offsets = np.searchsorted(line_starts, words.text_offsets)
    return np.column_stack(
        [
            byte_freqs @ _BYTE_CLASS_MATRIX,
            np.log1p(num_bytes),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(mean_over_words(word_lengths)),
            mean_over_words(word_lengths <= 3),
            mean_over_words(word_lengths > 20),
            mean_over_words(_IS_LETTER[data[words.starts]]),
            _duplicate_fraction(word_hashes, words.offsets),
            mean_over_words(repeats_previous[:-1]),
            _duplicate_fraction(trigram_hashes, sizes_to_offsets(trigram_counts)),
            np.log1p(num_bytes / np.maximum(np.diff(line_offsets), 1)),
            _duplicate_fraction(
                hash_spans(words.raw, line_starts, line_ends), line_offsets
            ),
        ]
    )


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each group that duplicate an earlier value in that group."""
    counts = np.diff(offsets)
    return (counts - np.diff(sort_unique_per_group(values, offsets)[1])) / np.maximum(
        counts, 1
    )
