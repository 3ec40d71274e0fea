"""Vectorized NumPy helpers over whole Arrow batches, so that tasks avoid per-word and per-byte Python loops.

Ragged data is one flat array plus offsets: group `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
SLICE_ROWS = 2**14

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that task memory scales with `max_bytes`, or the longest value, rather than the batch size."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in slice_batches([pa.record_batch({"text": texts})], "text")
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Convert ragged data to an Arrow binary array holding the raw bytes of each group."""
    item_size = values.itemsize if isinstance(values, np.ndarray) else 1
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_size),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of every element, given the group sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `run_start_mask`, return a mask of the rows in runs longer than one."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort keys below 2**31. Sorting them packed with their indices is several times faster than `argsort`."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & (2**32 - 1)


def sort_unique_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group of ragged data, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(keep_mask)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two well-mixed hashes into an order-sensitive hash."""
    return left * _HASH_MULTIPLIER + right


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the eight bytes at every offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(raw) + 17, "<u8", raw + bytes(24), strides=(1,))


def mask_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the low `num_bytes` bytes of each `sliding_uint64` value; `num_bytes` is clipped to [0, 8]."""
    return values & _LOW_BYTE_MASKS.take(num_bytes, mode="clip")


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `raw[start:end]`, covering all of its bytes."""
    chunks = sliding_uint64(raw)
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64), mix64(mask_low_bytes(chunks[starts], lengths))
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) >> 3
        span = np.repeat(long_spans, extra_chunk_counts)
        offset = 8 * concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            mix64(mask_low_bytes(chunks[starts[span] + offset], lengths[span] - offset))
            + offset.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, hashes[offset : offset + num_windows]
        )
    return mix64(window_hashes)


class WordSpans:
    """Byte spans of the words in texts, split on ASCII whitespace. Text `i` has the words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary())
        # Append a newline to each text so that words and lines never cross text boundaries.
        self.raw, self.text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.raw.translate(_IS_WORD_BYTE), bool)
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word after ASCII lowercasing."""
        return hash_spans(self.raw.lower(), self.starts, self.ends)
