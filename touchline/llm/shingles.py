"""Word shingle sets and a prefix index of their rarest shingles, for set similarity joins.

Under a global shingle ordering, two similar sets must have a shingle in common in their prefixes (prefix filtering;
Xiao, Wang, Lin and Yu, 2008). Ordering by ascending frequency prunes best: a text with enough unique shingles is
dropped before the join, and boilerplate shared by many documents sorts last and generates no candidate pairs.

Shingle frequencies are computed over the whole corpus. Each block of documents sends one packed request row per key
range for its distinct keys and receives a one-byte frequency rank per key, so a common shingle costs one entry per
block. A key is the leading bits of a shingle's hash. Key collisions overestimate frequencies but never lose a pair.

The number of key ranges grows with the corpus while the block size is fixed, so request rows would shrink to a single
key each. Large corpora therefore use two-stage aggregation: blocks send requests by coarse range, and the requests of
each cohort of blocks are combined and repartitioned by key range.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    WordSpans,
    to_binary_array,
    flatten_bytes,
    hash_windows,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    group_indices,
    concat_ranges,
    slice_batches,
    sort_unique_per_group,
    stable_argsort,
)
from touchline.llm.corpus import ROW_KEY_DDL, store
from touchline.settings import SHUFFLE_PARTITIONS, Setting
from touchline.sources.scratch import release_materialized

# Maximum number of key ranges for single-stage aggregation. The default covers about 32 GB of text.
MAX_DIRECT_KEY_RANGES = Setting("spark.touchline.directKeyRanges", 2**13)

_BLOCK_BYTES = 4 * 2**20
_RANGE_BITS = 24
_MAX_KEY_BITS = 49
_MEMBER_SCHEMA = f"{ROW_KEY_DDL}, size long, digest binary"
_BLOCK_SCHEMA = f"members array<struct<{_MEMBER_SCHEMA}>>, entries binary"
_RANK_REQUEST_SCHEMA = "key_range long, block long, uses binary"
_RANK_RESPONSE_SCHEMA = "key_range long, block long, ranks binary"
_POOLED_KEY_SCHEMA = "key_range long, cohort long, fine_range long"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = WordSpans(texts)
    starts = words.offsets + (width - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - (width - 1), np.minimum(words.counts, 1))
    return sort_unique_per_group(
        hash_windows(padded, width)[concat_ranges(starts[:-1], counts)],
        sizes_to_offsets(counts),
    )


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(set_hashes)
            for set_hashes in np.split(hashes, offsets[1:-1])
        ],
        pa.binary(),
    )


def min_row_key() -> Column:
    """Return an aggregate that selects the `row_key` with the smallest id in a group, with null ids last."""
    return F.min_by("row_key", F.struct(F.col("row_key.id").isNull(), "row_key"))


def build_prefix_index(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build the prefix index for rows with `row_key` and `text`, and return two materialized DataFrames.

    The first has each row's `row_key` with the `size` and `digest` of its shingle set. The second has one row per
    distinct set that may have an exact or near duplicate, with a `set_id`, its number of `copies`, their minimum
    `row_key` and its `prefix` keys. A smaller similar set shares at least one prefix key, and a similar set of equal
    or greater size shares one of the first `host_keys` prefix keys.
    """
    # Allowing several keys per byte of text makes collisions rare and keeps each key range under a million shingles.
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_key_bits = (
        _RANGE_BITS + (2 * SHUFFLE_PARTITIONS.get(texts_df.sparkSession)).bit_length()
    )
    key_bits = min(max(text_bytes.bit_length() + 2, min_key_bits), _MAX_KEY_BITS)

    packed_df = texts_df.mapInArrow(
        partial(_pack_blocks, width, key_bits), _BLOCK_SCHEMA
    )
    blocks_df = store(packed_df.withColumn("block", F.monotonically_increasing_id()))
    prefixes_df = (
        blocks_df.groupBy("block")
        .cogroup(_compute_key_ranks(blocks_df, key_bits).groupBy("block"))
        .applyInArrow(
            lambda block, responses: _extract_prefixes(block, responses, threshold),
            f"{_MEMBER_SCHEMA}, host_keys long, prefix array<long>",
        )
    )
    grouped_by_set = prefixes_df.groupBy("digest", "size", "host_keys", "prefix")
    distinct_df = grouped_by_set.agg(
        min_row_key().alias("row_key"), F.count("*").alias("copies")
    )
    sets_df = store(distinct_df.withColumn("set_id", F.monotonically_increasing_id()))
    members_df = store(blocks_df.select(F.inline("members")))
    release_materialized(blocks_df)
    return members_df, sets_df


def _compute_key_ranks(blocks_df: DataFrame, key_bits: int) -> DataFrame:
    """Return the frequency ranks of each block's keys, with one row per block and requested range.

    In two-stage aggregation, the key range bits are split between the two stages. A cohort has about as many blocks
    as there are coarse ranges, so it contributes roughly one block's worth of keys to each range.
    """
    entries_df = blocks_df.select("block", "entries")
    range_bits = key_bits - _RANGE_BITS
    if 2**range_bits <= MAX_DIRECT_KEY_RANGES.get(blocks_df.sparkSession):
        requests_df = entries_df.mapInArrow(
            partial(_build_rank_requests, _RANGE_BITS, np.uint32), _RANK_REQUEST_SCHEMA
        )
        return requests_df.groupBy("key_range").applyInArrow(
            _resolve_rank_requests, _RANK_RESPONSE_SCHEMA
        )
    fine_bits = range_bits // 2
    cohort = F.pmod(
        F.xxhash64("block"), F.lit(1 + (blocks_df.count() >> (range_bits - fine_bits)))
    )
    requests_df = entries_df.mapInArrow(
        partial(_build_rank_requests, _RANGE_BITS + fine_bits, np.uint64),
        _RANK_REQUEST_SCHEMA,
    )
    cohorts = requests_df.withColumn("cohort", cohort).groupBy("key_range", "cohort")
    combined_df = cohorts.applyInArrow(
        _combine_cohort_requests, f"{_POOLED_KEY_SCHEMA}, uses binary"
    )
    responses_df = combined_df.groupBy("fine_range").applyInArrow(
        _resolve_cohort_requests, f"{_POOLED_KEY_SCHEMA}, ranks binary"
    )
    return cohorts.cogroup(responses_df.groupBy("key_range", "cohort")).applyInArrow(
        _split_cohort_responses, _RANK_RESPONSE_SCHEMA
    )


def _pack_blocks(
    width: int, key_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its sorted (key, member) pairs delta-encoded and split into byte planes."""
    for batch in slice_batches(batches, "text", _BLOCK_BYTES):
        hashes, offsets = compute_shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        member_bits = (len(batch) - 1).bit_length()
        keys = (hashes >> np.uint64(64 - key_bits)).view(np.int64)
        deltas = np.diff(np.sort(keys << member_bits | group_indices(sizes)), prepend=0)
        num_planes = int(deltas.max(initial=0)).bit_length() // 8 + 1
        entries = (
            bytes([member_bits, num_planes])
            + deltas.view(np.uint8).reshape(-1, 8).T[:num_planes].tobytes()
        )
        fields = {
            "row_key": batch["row_key"],
            "size": sizes,
            "digest": compute_set_digests(hashes, offsets),
        }
        members = to_list_array(
            pa.record_batch(fields).to_struct_array(), [0, len(batch)]
        )
        yield pa.record_batch({"members": members, "entries": [entries]})


def _unpack_entries(entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's entries into its keys, in ascending order, and the member index of each key."""
    member_bits, num_planes = entries[:2]
    deltas = np.zeros(((len(entries) - 2) // num_planes, 8), np.uint8)
    deltas.T[:num_planes] = np.frombuffer(entries, np.uint8)[2:].reshape(num_planes, -1)
    pairs = np.cumsum(deltas.view(np.int64))
    return pairs >> member_bits, pairs & (2**member_bits - 1)


def _build_rank_requests(
    low_bits: int, entry_dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and key range, packing each distinct key with its count, capped at 255.

    Keys in the same range differ only in their lowest `low_bits` bits.
    """
    for batch in batches:
        for block_id, entries in zip(batch["block"].to_pylist(), batch["entries"]):
            keys, _ = _unpack_entries(entries.as_py())
            run_starts = np.flatnonzero(run_start_mask(keys))
            keys, counts = keys[run_starts], np.minimum(
                np.diff(run_starts, append=len(keys)), 255
            )
            key_ranges, packed = _group_by_key_range(
                keys >> low_bits, (keys << 8 | counts).astype(entry_dtype)
            )
            yield pa.record_batch(
                {
                    "key_range": key_ranges,
                    "block": np.full(len(packed), block_id),
                    "uses": packed,
                }
            )


def _group_by_key_range(
    key_ranges: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    run_starts = np.flatnonzero(run_start_mask(key_ranges))
    return key_ranges[run_starts], to_binary_array(
        entries, np.append(run_starts, len(entries))
    )


def _sum_counts_by_key(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum packed (key, count) entries by key. Return the sort order, each key's start in that order, and its total."""
    count_bits = 8 * entries.itemsize - _RANGE_BITS
    order = stable_argsort(entries >> count_bits)
    entries = entries[order]
    run_starts = np.flatnonzero(run_start_mask(entries >> count_bits))
    return (
        order,
        run_starts,
        np.add.reduceat(entries & (2**count_bits - 1), run_starts, dtype=np.uint64),
    )


def _compute_frequency_ranks(requests: pa.Table, entry_dtype: type) -> pa.Array:
    """Return a log-scaled frequency rank for each requested key. Keys that occur only once have rank 0."""
    raw, offsets = flatten_bytes(requests["uses"])
    entries = np.frombuffer(raw, entry_dtype)
    order, run_starts, totals = _sum_counts_by_key(entries)
    ranks = np.empty(len(entries), np.uint8)
    ranks[order] = np.repeat(
        np.minimum(8 * np.log2(totals), 255).astype(np.uint8),
        np.diff(run_starts, append=len(order)),
    )
    return to_binary_array(ranks, offsets // entries.itemsize)


def _resolve_rank_requests(requests: pa.Table) -> pa.Table:
    return requests.select(["key_range", "block"]).append_column(
        "ranks", _compute_frequency_ranks(requests, np.uint32)
    )


def _combine_cohort_requests(requests: pa.Table) -> pa.Table:
    """Combine a cohort's requests into one per key range. Entries are 64-bit so that summed counts cannot overflow."""
    entries = np.sort(np.frombuffer(flatten_bytes(requests["uses"])[0], np.int64))
    run_starts = np.flatnonzero(run_start_mask(entries >> 8))
    keys = entries[run_starts] >> 8
    totals = np.add.reduceat(entries & 255, run_starts)
    fine_ranges, packed = _group_by_key_range(
        keys >> _RANGE_BITS, keys << (64 - _RANGE_BITS) | totals
    )
    group_columns = {
        name: pa.repeat(requests[name][0], len(packed))
        for name in ("key_range", "cohort")
    }
    return pa.table(group_columns | {"fine_range": fine_ranges, "uses": packed})


def _resolve_cohort_requests(requests: pa.Table) -> pa.Table:
    return requests.drop_columns("uses").append_column(
        "ranks", _compute_frequency_ranks(requests, np.uint64)
    )


def _split_cohort_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    raw, offsets = flatten_bytes(requests["uses"])
    _, inverse_indices = np.unique(
        np.frombuffer(raw, np.int64) >> 8, return_inverse=True
    )
    ranks = np.frombuffer(
        flatten_bytes(responses.sort_by("fine_range")["ranks"])[0], np.uint8
    )[inverse_indices]
    return requests.select(["key_range", "block"]).append_column(
        "ranks", to_binary_array(ranks, offsets // 8)
    )


def _extract_prefixes(
    block: pa.Table, responses: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return each member's prefix keys, rarest first, excluding keys that occur only once in the corpus.

    Members left with an empty prefix are dropped.
    """
    members = pa.Table.from_struct_array(block["members"][0].values)
    keys, member_indices = _unpack_entries(block["entries"][0].as_py())
    ranks = np.frombuffer(
        flatten_bytes(responses.sort_by("key_range")["ranks"])[0], np.uint8
    )[run_start_mask(keys).cumsum() - 1]
    repeated = np.flatnonzero(ranks)
    keys = keys[repeated]
    member_indices = member_indices[repeated]
    ranks = ranks[repeated]
    repeated_counts = np.bincount(member_indices, minlength=len(members))

    def compute_prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(
            -members["size"].to_numpy()
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        return np.clip(repeated_counts - min_overlap + 1, 0, repeated_counts)

    lengths = compute_prefix_lengths(threshold)
    prefix_indices = stable_argsort(member_indices << 8 | ranks)[
        concat_ranges(sizes_to_offsets(repeated_counts)[:-1], lengths)
    ]
    members = members.append_column(
        "host_keys", [compute_prefix_lengths(2 * threshold / (1 + threshold))]
    )
    return members.append_column(
        "prefix", to_list_array(keys[prefix_indices], sizes_to_offsets(lengths))
    ).filter(lengths > 0)
