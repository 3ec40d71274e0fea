"""Split the skewed blocks of a similarity join without losing any similar pair.

Boilerplate text has no rare shingles, so even its rarest shingle puts a fixed fraction of the corpus in one block.
The prefix filter holds for any ordering shared by both sets, so it can be reapplied within a block, using shingle
frequencies among that block's members only. The shingles that formed the block then sort last, and the members are
split by the next shingle they share. This repeats until every block is small or cannot be split further.

A block member (a row of `seats`) has the columns `meeting` (the block id), `set_id`, `size`, `group` and `host` (true
on the index side of the join, false on the probe side). Splitting preserves every pair of an index member and a
similar probe member from another group that sorts after it by size and then id.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import flatten_bytes, to_list_array, slice_batches
from touchline.llm.corpus import store
from touchline.operators.joins import lookup_join, shuffle_lookup_join
from touchline.settings import Setting
from touchline.sources.scratch import release_materialized

# Blocks with more candidate pairs per member than this are split. Smaller ones are cheaper to compare by bitmap.
MAX_PAIRS_PER_MEMBER = Setting("spark.touchline.pairsPerSeat", 256)

_MEMBER_COLUMNS = ["meeting", "set_id", "size", "group", "host"]
_UNPACKED_SCHEMA = "meeting long, set_id long, size long, group long, host boolean, shingles array<long>"


def split_skewed_blocks(
    seats: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Reassign members to smaller blocks, keeping all similar pairs while pruning other candidates.

    `signatures` has the packed `shingles` of each `set_id`. A split is accepted only if it at least halves the block's
    candidate pairs, so the number of passes is logarithmic in the pair count.
    """
    max_pairs = MAX_PAIRS_PER_MEMBER.get(seats.sparkSession)
    finalized = []
    to_release = []
    seats = store(seats.select(_MEMBER_COLUMNS))
    get_keys = partial(_explode_shingle_keys, signatures)
    while not (
        skewed_blocks := store(
            _compute_block_stats(seats).filter(
                F.col("pairs") > max_pairs * F.col("seats")
            )
        )
    ).isEmpty():
        phrases = store(
            _group_keys_into_phrases(
                get_keys(lookup_join(seats, skewed_blocks, ["meeting"], "left_semi"))
            )
        )
        sub_blocks = store(_parts(phrases, threshold))
        remaining_pairs = (
            _compute_block_stats(sub_blocks, "part")
            .groupBy("meeting")
            .agg(F.sum("pairs").alias("pairs_left"))
        )
        split_stats = lookup_join(skewed_blocks, remaining_pairs, ["meeting"]).fillna(
            0, "pairs_left"
        )
        split_block_ids = store(
            split_stats.filter(2 * F.col("pairs_left") <= F.col("pairs")).select(
                "meeting"
            )
        )
        finalized.append(
            lookup_join(seats, split_block_ids, ["meeting"], "left_anti").select(
                _MEMBER_COLUMNS
            )
        )
        accepted = lookup_join(sub_blocks, split_block_ids, ["meeting"], "left_semi")
        seats = store(
            accepted.withColumns(
                {"parent": F.col("meeting"), "meeting": F.col("part")}
            ).drop("part")
        )
        release_materialized(skewed_blocks, sub_blocks, *to_release)
        get_keys = partial(_remaining_phrase_keys, phrases)
        to_release = [phrases]
    release_materialized(skewed_blocks, *to_release)
    return reduce(DataFrame.union, finalized, seats.select(_MEMBER_COLUMNS))


def max_candidate_size(threshold: Fraction, overlap: Column) -> Column:
    """Return the largest set size that meets `threshold` when sharing `overlap` shingles with a set of the row's `size`."""
    scaled_overlap = overlap * (threshold.numerator + threshold.denominator)
    return F.call_function("div", scaled_overlap, F.lit(threshold.numerator)) - F.col(
        "size"
    )


def _candidate_pair_count() -> Column:
    return F.count_if("host").cast("double") * F.count_if(~F.col("host"))


def _compute_block_stats(seats: DataFrame, *extra_keys: str) -> DataFrame:
    return seats.groupBy("meeting", *extra_keys).agg(
        _candidate_pair_count().alias("pairs"), F.count("*").alias("seats")
    )


def _explode_shingle_keys(signatures: DataFrame, seats: DataFrame) -> DataFrame:
    """Return one row per member and shingle, with the shingle as `key` and a `weight` of 1."""
    packed = shuffle_lookup_join(
        seats, signatures.select("set_id", "shingles"), ["set_id"]
    )
    # Rebalance first: member rows are narrow and fit in a few partitions, which their shingles would make too large.
    unpacked = packed.hint("rebalance").mapInArrow(_unpack_shingles, _UNPACKED_SCHEMA)
    return unpacked.select(
        *_MEMBER_COLUMNS, F.explode("shingles").alias("key"), F.lit(1).alias("weight")
    )


def _remaining_phrase_keys(phrases: DataFrame, seats: DataFrame) -> DataFrame:
    """Return each member's phrases as keys, starting from the phrase that formed its sub-block.

    Pairs that share an earlier phrase are covered by that phrase's sub-block.
    """
    renames = {"meeting": "parent", "phrase": "key", "remaining": "from_key"}
    member_keys = seats.join(
        phrases.withColumnsRenamed(renames).hint("merge"),
        ["parent", *_MEMBER_COLUMNS[1:]],
    )
    return member_keys.filter(F.col("from_key") <= F.col("remaining")).select(
        *_MEMBER_COLUMNS, "key", "weight"
    )


def _group_keys_into_phrases(member_keys: DataFrame) -> DataFrame:
    """Return each member's phrases, with the weight `remaining` from each one onward in ascending order of pair count.

    A `phrase` represents all keys shared by the same members of a block, since each would produce the same sub-block.
    """
    members_hash = F.bit_xor(F.xxhash64("set_id", "host"))
    shared_keys = _with_key_stats(
        member_keys,
        "key",
        _candidate_pair_count().alias("pairs"),
        members_hash.alias("phrase"),
    )
    phrases = shared_keys.groupBy(*_MEMBER_COLUMNS, "pairs", "phrase").agg(
        F.sum("weight").alias("weight")
    )
    suffix_window = Window.partitionBy(_MEMBER_COLUMNS).orderBy(
        F.desc("pairs"), "phrase"
    )
    return phrases.select(
        *_MEMBER_COLUMNS,
        "phrase",
        "weight",
        F.sum("weight").over(suffix_window).alias("remaining"),
    )


def _parts(phrases: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each member to a sub-block (`part`) for every phrase that could be the first it shares with a match.

    The weight remaining from that phrase onward bounds the size of a match. A member is pruned from the sub-block if
    the other side of the join has no member within those bounds.
    """
    is_index_side = F.col("host")
    size = F.col("size")
    size_bound = max_candidate_size(threshold, F.col("remaining"))
    min_size = F.when(is_index_side, size).otherwise(
        F.expr(f"(size * {threshold.numerator} - 1) DIV {threshold.denominator} + 1")
    )
    max_size = F.when(is_index_side, size_bound).otherwise(F.least(size, size_bound))
    sort_key = F.struct("size", "set_id")

    def aggregate_bounds(side: Column) -> Column:
        bounds = {
            "first": (F.min, sort_key),
            "last": (F.max, sort_key),
            "least": (F.min, min_size),
            "most": (F.max, max_size),
        }
        return F.struct(
            *(
                agg_fn(F.when(side, value)).alias(name)
                for name, (agg_fn, value) in bounds.items()
            )
        )

    side_bounds = aggregate_bounds(is_index_side).alias("hosts"), aggregate_bounds(
        ~is_index_side
    ).alias("guests")
    candidates = _with_key_stats(
        phrases.filter(min_size <= max_size), "phrase", *side_bounds
    )
    other_side = F.when(is_index_side, F.col("guests")).otherwise(F.col("hosts"))
    in_order = F.when(is_index_side, sort_key < other_side["last"]).otherwise(
        sort_key > other_side["first"]
    )
    can_match = in_order & size.between(other_side["least"], other_side["most"])
    return candidates.filter(can_match).select(
        *_MEMBER_COLUMNS, "remaining", F.xxhash64("meeting", "phrase").alias("part")
    )


def _with_key_stats(member_keys: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates per block and key, and drop the keys that produce no cross-group candidate pair."""
    has_candidates = (_candidate_pair_count() > 0) & (F.min("group") < F.max("group"))
    key_stats = member_keys.groupBy("meeting", key).agg(
        has_candidates.alias("useful"), *aggregates
    )
    return shuffle_lookup_join(
        member_keys, key_stats.filter("useful").drop("useful"), ["meeting", key]
    )


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "shingles"):
        raw, offsets = flatten_bytes(batch["shingles"])
        yield batch.select(_MEMBER_COLUMNS).append_column(
            "shingles", to_list_array(np.frombuffer(raw, np.int64), offsets // 8)
        )
