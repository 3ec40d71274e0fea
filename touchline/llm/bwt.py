"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

Each shard sorts only its own suffixes. The merge (Holt and McMillan, 2014) never compares two suffixes. It starts
with the shards' rows concatenated. Each pass sorts this interleave by BWT symbol and applies the last-to-first (LF)
mapping to every row, which extends the sorted prefix by one symbol. As in Egidi and Manzini (2017), the passes also
track the boundaries of blocks of rows with a common prefix, and skip resolved blocks in later passes.

Symbols are unsigned integers of any width. Every string has one more row than symbols, for its empty suffix. These
rows come first in their shard, in string order, so no common prefix crosses a string boundary.
"""

import numpy as np

from touchline.llm.arrays import (
    duplicate_run_mask,
    sizes_to_offsets,
    run_start_mask,
    group_indices,
    concat_ranges,
    stable_argsort,
)


def compute_shard_bwts(
    symbols: np.ndarray, rows: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated BWTs of consecutive shards, and the primary index of each string.

    Shard `j` holds `strings[j]` strings. String `i` spans `rows[i]` symbols, the last of which is a terminator. Its
    primary index is the row within its shard that represents the whole string, and so has no preceding symbol.
    """
    string_offsets = sizes_to_offsets(rows)
    shard_starts = np.repeat(string_offsets[sizes_to_offsets(strings)[:-1]], strings)
    keys = np.unique(symbols, return_inverse=True)[1] + len(rows)
    keys[string_offsets[1:] - 1] = np.arange(len(rows))
    suffix_ranks = _rank_suffixes(
        np.repeat(shard_starts, rows) * 2 * len(symbols) + keys
    )
    bwts = np.empty_like(symbols)
    bwts[suffix_ranks] = np.roll(symbols, 1)
    return bwts, suffix_ranks[string_offsets[:-1]] - shard_starts


def _rank_suffixes(keys: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, re-sorting only those still tied. Each string must end in a unique key."""
    ranks = np.empty(len(keys), np.int64)
    suffixes = rows = np.arange(len(keys))
    prefix_length = 1
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = duplicate_run_mask(is_run_start)
        suffixes, rows = suffixes[is_tied], rows[is_tied]
        keys = ranks[suffixes] * len(ranks) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return ranks


class ShardMerge:
    """Merges concatenated shards from `compute_shard_bwts`, which may have been built by different tasks.

    `string` and `position` identify the suffix that each row represents; `symbol_at` reads the original strings.
    """

    def __init__(
        self,
        bwts: np.ndarray,
        primary_indices: np.ndarray,
        rows: np.ndarray,
        strings: np.ndarray,
    ):
        self._bounds = sizes_to_offsets(rows)
        shard_offsets = self._bounds[sizes_to_offsets(strings)]
        empty_suffix_rows = concat_ranges(shard_offsets[:-1], strings)
        has_symbol, is_nonempty = np.ones((2, len(bwts)), bool)
        has_symbol[primary_indices + np.repeat(shard_offsets[:-1], strings)] = False
        is_nonempty[empty_suffix_rows] = False

        # LF mapping: within a shard, the rows preceded by a symbol are in the same order as those that start with it.
        self._letters = np.unique(bwts, return_inverse=True)[1]
        sorted_rows = np.flatnonzero(has_symbol)
        for key in (self._letters, group_indices(np.diff(shard_offsets))):
            sorted_rows = sorted_rows[stable_argsort(key[sorted_rows])]
        self._longer = np.zeros(len(bwts), np.int64)
        self._longer[sorted_rows] = np.flatnonzero(is_nonempty)

        self._symbols = np.zeros_like(bwts)
        suffix_array = np.empty(len(bwts), np.int64)
        active_rows = empty_suffix_rows
        positions = self._bounds[1:] - 1
        while len(active_rows):
            suffix_array[active_rows] = positions
            has_previous = has_symbol[active_rows]
            active_rows = active_rows[has_previous]
            positions = positions[has_previous] - 1
            self._symbols[positions], active_rows = (
                bwts[active_rows],
                self._longer[active_rows],
            )
        self.string = group_indices(rows)[suffix_array]
        self.position = suffix_array - self._bounds[self.string]

    def symbol_at(self, string: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._symbols[self._bounds[string] + position]

    def repeated_intervals(
        self, depth: int, has_duplicates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose first `depth` symbols are repeated, in merged order, and the interval id of each.

        An interval holds the suffixes from all shards that share that prefix. It may be a single row if its string is
        flagged in `has_duplicates`, since such a string represents several identical ones.
        """
        row_has_duplicates = has_duplicates[self.string]
        interleave = np.flatnonzero(self.position >= depth)
        block_ids = np.zeros(len(interleave), np.int64)
        for _ in range(depth):
            symbol_ranks = self._letters[interleave]
            order = stable_argsort(symbol_ranks)
            interleave = self._longer[interleave[order]]
            is_block_start = run_start_mask(symbol_ranks[order], block_ids[order])
            unresolved = np.flatnonzero(
                duplicate_run_mask(is_block_start) | row_has_duplicates[interleave]
            )
            interleave = interleave[unresolved]
            block_ids = is_block_start[unresolved].cumsum()
        return interleave, block_ids
