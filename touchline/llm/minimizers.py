"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's minimizer is its `gram`-byte substring with the smallest hash, taking the leftmost on ties (Roberts et al.,
2004). It depends only on the window's content, and adjacent windows usually share it. A segment is a maximal run of
windows with the same minimizer, and its anchor is that minimizer's hash. Every window belongs to exactly one segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import (
    combine_hashes,
    mask_low_bytes,
    mix64,
    sliding_uint64,
    run_start_mask,
)

# Number of windows processed at a time, chosen to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 2**15


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment.

    `text` is the index of its text, `start` and `end` are its byte range in the concatenated texts, `anchor` is its
    minimizer's hash, and `lead` is the minimizer's byte offset from `start`.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


def split_into_segments(
    data: bytes, offsets: np.ndarray, window: int, gram: int
) -> Segments:
    """Split each text `data[offsets[i]:offsets[i + 1]]` into segments. Texts shorter than a window produce none."""
    eligible_texts = np.flatnonzero(np.diff(offsets) >= window)
    if not len(eligible_texts):
        return Segments(*np.empty((len(Segments._fields), 0), np.int64))
    run_starts, minimizer_positions, anchors = _find_minimizer_runs(data, window, gram)
    boundaries = np.sort(
        np.concatenate(
            [
                run_starts,
                offsets[eligible_texts],
                offsets[eligible_texts + 1] - window + 1,
            ]
        )
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (starts < stops) & (starts + window <= offsets[text_indices + 1])
    starts = starts[is_valid]
    stops = stops[is_valid]
    text_indices = text_indices[is_valid]
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    return Segments(
        text_indices,
        starts,
        stops + window - 1,
        anchors[run_indices],
        minimizer_positions[run_indices] - starts,
    )


def _find_minimizer_runs(data: bytes, window: int, gram: int) -> np.ndarray:
    """Return the first window, minimizer position and hash of each run sharing a minimizer, ignoring text boundaries."""
    words = sliding_uint64(data)
    unit_bytes = min(gram, 8)
    num_windows = len(data) - window + 1
    # Pack the position into the low bits of each hash, so one minimum finds the smallest hash and its leftmost position.
    positions = np.arange(_CHUNK_SIZE + window, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    runs = []
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        unit_hashes = mix64(
            mask_low_bytes(
                words[
                    chunk_start : min(chunk_start + _CHUNK_SIZE, num_windows)
                    + window
                    - unit_bytes
                ],
                unit_bytes,
            )
        )
        gram_hashes = _sliding_reduce(
            unit_hashes,
            unit_bytes,
            gram,
            lambda left, right: combine_hashes(left ^ (left >> np.uint64(29)), right),
        )
        window_minima = _sliding_reduce(
            gram_hashes & ~position_mask | positions[: len(gram_hashes)],
            1,
            window - gram + 1,
            np.minimum,
        )
        run_starts = np.flatnonzero(run_start_mask(window_minima))
        minimizer_positions = (window_minima[run_starts] & position_mask).view(np.int64)
        runs.append(
            [
                chunk_start + run_starts,
                chunk_start + minimizer_positions,
                gram_hashes[minimizer_positions].view(np.int64),
            ]
        )
    all_runs = np.concatenate(runs, axis=1)
    return all_runs[:, run_start_mask(all_runs[1])]


def _sliding_reduce(
    values: np.ndarray, current_width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `current_width` to `target_width` positions by repeated doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
