"""A static rANS (range asymmetric numeral system) codec for token ids (Duda, 2013; interleaved as in Giesen, 2014).

Block layout, little-endian:

    header        magic "TRB1", CRC-32 of the frequency table, number of ids, CRC-32 of the body
    checkpoints   one per 16,384 ids: offset of its first word, CRC-32 of its ids, and the states of its 32 lanes
    words         32 bits each, in decoding order

Ids are assigned to lanes round-robin. Decoding can start at any checkpoint, so all lanes of a block advance in a
single vectorised operation, and a range of ids can be read without decoding the whole block.
"""

import struct
import zlib

import numpy as np

from touchline.llm.arrays import sizes_to_offsets

NUM_LANES = 32
IDS_PER_CHECKPOINT = 16_384

_MAGIC = b"TRB1"
_HEADER_FORMAT = "<4sIQI"
_CHECKPOINT_DTYPE = np.dtype(
    [("word", "<u4"), ("crc32", "<u4"), ("states", "<u8", NUM_LANES)]
)
# Renormalisation keeps each state in [2**31, 2**63) by writing or reading one word at a time.
_MIN_STATE = np.uint64(2**31)
_WORD_BITS = np.uint64(32)


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every id with a non-zero count gets at least 1."""
    is_present = counts > 0
    total = 2 ** max(12, int(is_present.sum()).bit_length() + 4)
    frequencies = is_present + np.floor(
        counts / max(counts.sum(), 1) * (total - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.astype("<u4")


class RansCodec:
    """Encodes and decodes blocks using a frequency table from `scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        self._table_crc32 = ids_crc32(frequencies)
        self._bits = np.uint64(total.bit_length() - 1)
        # An extra id pads the last lanes. It has probability 1, so encoding it is a no-op.
        self._filler = len(frequencies)
        self._frequencies = np.append(frequencies, total).astype(np.uint64)
        self._firsts = np.append(sizes_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray) -> bytes:
        if len(ids) and (
            ids.max() >= self._filler
            or not self._frequencies[np.flatnonzero(np.bincount(ids))].all()
        ):
            raise ValueError("an id has no frequency in the table")
        num_checkpoints, num_steps = _block_layout(len(ids))
        padded = np.full(
            num_checkpoints * num_steps * NUM_LANES, self._filler, np.uint32
        )
        padded[: len(ids)] = ids
        id_grid = padded.reshape(num_checkpoints, num_steps, NUM_LANES)
        words = np.empty(id_grid.shape, "<u4")
        emitted = np.empty(id_grid.shape, bool)
        states = np.full((num_checkpoints, NUM_LANES), _MIN_STATE)
        for step in reversed(range(num_steps)):
            step_ids = id_grid[:, step].astype(np.intp)
            frequency = self._frequencies.take(step_ids)
            needs_renorm = states >= frequency << (np.uint64(63) - self._bits)
            words[:, step], emitted[:, step] = states, needs_renorm
            states >>= needs_renorm * _WORD_BITS
            quotient = states // frequency
            states += (
                (quotient << self._bits)
                - quotient * frequency
                + self._firsts.take(step_ids)
            )

        checkpoints = np.empty(num_checkpoints, _CHECKPOINT_DTYPE)
        checkpoints["word"] = sizes_to_offsets(emitted.sum(axis=(1, 2)))[:-1]
        checkpoints["crc32"], checkpoints["states"] = _checkpoint_crcs(ids), states
        body = checkpoints.tobytes() + words[emitted].tobytes()
        return (
            struct.pack(
                _HEADER_FORMAT, _MAGIC, self._table_crc32, len(ids), zlib.crc32(body)
            )
            + body
        )

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode ids `start:stop` of a block, using only the checkpoints that cover that range."""
        num_ids, checkpoints, words = self._open(block)
        start, stop, _ = slice(start, stop).indices(num_ids)
        first_checkpoint = start // IDS_PER_CHECKPOINT
        checkpoints = checkpoints[first_checkpoint : -(-stop // IDS_PER_CHECKPOINT)]
        states = checkpoints["states"].copy()
        last_word_offset = checkpoints["word"].astype(np.int64)[:, None] - 1
        id_grid = np.empty(
            (len(checkpoints), _block_layout(num_ids)[1], NUM_LANES), np.uint32
        )
        for step in range(id_grid.shape[1]):
            slots = states & np.uint64(len(self._id_of_slot) - 1)
            id_grid[:, step] = step_ids = self._id_of_slot.take(
                slots.view(np.int64)
            ).astype(np.intp)
            states = (
                self._frequencies.take(step_ids) * (states >> self._bits)
                + slots
                - self._firsts.take(step_ids)
            )
            needs_renorm = states < _MIN_STATE
            word_offsets = last_word_offset + needs_renorm.cumsum(axis=1)
            states = (states << (needs_renorm * _WORD_BITS)) | (
                words.take(word_offsets, mode="clip") * needs_renorm
            )
            last_word_offset = word_offsets[:, -1:]

        num_skipped = first_checkpoint * IDS_PER_CHECKPOINT
        ids = id_grid.ravel()[: num_ids - num_skipped]
        if _checkpoint_crcs(ids) != checkpoints["crc32"].tolist():
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return ids[start - num_skipped : stop - num_skipped]

    def _open(self, block: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        if len(block) < struct.calcsize(_HEADER_FORMAT):
            raise CorruptBlockError("the block is shorter than its header")
        magic, table_crc32, num_ids, body_crc32 = struct.unpack_from(
            _HEADER_FORMAT, block
        )
        body = block[struct.calcsize(_HEADER_FORMAT) :]
        num_checkpoints = _block_layout(num_ids)[0]
        if (
            magic != _MAGIC
            or zlib.crc32(body) != body_crc32
            or num_checkpoints * _CHECKPOINT_DTYPE.itemsize > len(body)
        ):
            raise CorruptBlockError("the block does not match its checksum")
        if table_crc32 != self._table_crc32:
            raise CorruptBlockError(
                "the block was written with another frequency table"
            )
        words = np.frombuffer(
            body + bytes(4), "<u4", offset=num_checkpoints * _CHECKPOINT_DTYPE.itemsize
        )
        return num_ids, np.frombuffer(body, _CHECKPOINT_DTYPE, num_checkpoints), words


def _block_layout(num_ids: int) -> tuple[int, int]:
    """Return the number of checkpoints and the number of steps per lane for a block of `num_ids` ids."""
    return -(-num_ids // IDS_PER_CHECKPOINT), -(
        -min(num_ids, IDS_PER_CHECKPOINT) // NUM_LANES
    )


def _checkpoint_crcs(ids: np.ndarray) -> list[int]:
    return [
        ids_crc32(ids[start : start + IDS_PER_CHECKPOINT])
        for start in range(0, len(ids), IDS_PER_CHECKPOINT)
    ]
