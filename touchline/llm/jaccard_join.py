"""Exact Jaccard similarity self-join on word shingles, and the near-duplicate groups formed by its edges.

Sets are compared in tiles of bounded size. A tile compares left-side sets (`host` is true) from one size band with
right-side sets from that band and the next, since no other sizes can reach the threshold. Every set has a bitmap in
which each shingle flips one hashed bit. The Hamming distance between two bitmaps gives an upper bound on the overlap
(Sandes, Teodoro and Melo, 2020), and only pairs that pass this filter have their sorted shingles fetched and
intersected.

Tiling whole bands would take quadratic time, so prefix filtering first splits each band into candidate buckets of sets
that share a rare shingle, which loses no edges (`touchline.llm.shingles`). Each bucket is compared with its pivot,
which already connects most near duplicates. Where many sets remain unconnected, each is checked against its best
candidate in a single tile. After that, only pairs from different groups are compared exhaustively, so a large group is
never compared with itself. Blocks that are still skewed are split further by the other shingles their sets share
(`touchline.llm.crowds`).

A block is one left-by-right comparison, identified by the `meeting` column. `seats` holds the block members, with one
row per set, block and side.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import to_binary_array, slice_batches
from touchline.llm.corpus import row_key, store, text_or_empty
from touchline.llm.crowds import split_skewed_blocks, max_candidate_size
from touchline.llm.shingles import (
    min_row_key,
    build_prefix_index,
    compute_set_digests,
    compute_shingle_sets,
)
from touchline.operators.components import (
    connected_components,
    contract_edges,
    expand_components,
)
from touchline.operators.joins import lookup_join, shuffle_lookup_join
from touchline.operators.ordered import top_n_per_key
from touchline.settings import Setting
from touchline.sources.scratch import release_materialized

# Target number of shingles on each side of a tile. Every set counts as its size plus `_SET_OVERHEAD`.
TILE_SHINGLES = Setting("spark.touchline.tileShingles", 2**17)
_SET_OVERHEAD = 512
_BITS_PER_SHINGLE = 4
# In blocks with more than this many pairs per member, each set is first checked against its best candidate.
_PROBE_PAIRS_THRESHOLD = 4
_SIGNATURES_SCHEMA = "set_id long, bitmap binary, shingles binary"
_PAIR_COLUMNS = ["a", "b", "group_a", "group_b"]
_EDGE_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


@dataclass(frozen=True)
class _SimilarityIndex:
    """The materialized prefix index and candidate buckets (`circles`), plus each bucketed set's bitmap and shingles."""

    threshold: Fraction
    members: DataFrame
    sets: DataFrame
    circles: DataFrame
    signatures: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component)
    and `group_size`. Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.

    A text that is null or has no words has no shingles and no edges. A text shorter than `width` words is a single
    shingle, and long texts are not truncated. The threshold is inclusive. Each row is compared by its own text, so
    repeated rows are duplicates of each other. `component_id` is null only if the group has no non-null id. Empty input
    gives an empty result. Other columns are ignored.
    """
    return _assign_row_groups(docs, width, threshold).select(
        F.col("row_key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first_row.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per `find_near_duplicate_groups` group, with all its columns.

    Only rows with the same id and text share a row key, so only those need an extra grouping step to pick one.
    """
    grouped = _assign_row_groups(docs, width, threshold).groupBy(
        "row_key", F.expr("row_key = first_row").alias("is_first")
    )
    duplicate_keys = store(grouped.count().filter("NOT is_first OR count > 1"))
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    repeated_first_keys = duplicate_keys.filter("is_first")
    deduplicated = keyed_docs.join(duplicate_keys, "row_key", "left_anti")
    if not repeated_first_keys.isEmpty():
        repeated_rows = keyed_docs.join(repeated_first_keys, "row_key", "left_semi")
        deduplicated = deduplicated.union(
            top_n_per_key(
                repeated_rows, ["row_key"], [F.col("row_key")], 1, "place"
            ).drop("place")
        )
    return deduplicated.select("document.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of representatives, and a mapping from each row's `doc_id` to its `representative`.

    Documents with the same shingle set are represented by their minimum id. Each pair has `doc_a`, `doc_b` and
    `similarity`. If only the groups are needed, `find_near_duplicate_groups` is much cheaper, since n near duplicates
    produce about n * n / 2 pairs.
    """
    index = _build_index(docs, width, threshold)
    bucket_members = index.circles.withColumns(
        {"meeting": F.col("pivot"), "group": F.col("set_id")}
    )
    blocks = bucket_members.filter("host").union(
        bucket_members.withColumn("host", F.lit(False))
    )
    edges = store(
        _find_edges(
            _tiles(split_skewed_blocks(blocks, index.signatures, index.threshold)),
            index,
            every_link=True,
        )
    )
    release_materialized(index.circles, index.signatures)
    representatives = index.sets.select(
        "set_id", "digest", F.col("row_key.id").alias("representative")
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges,
            representatives.select(
                "set_id", F.col("representative").alias(f"id_{endpoint}")
            ),
            {endpoint: "set_id"},
        )
    ids = F.array_sort(F.array("id_a", "id_b"))
    members = lookup_join(index.members, representatives, ["digest"]).select(
        "row_key.id", F.coalesce("representative", "row_key.id")
    )
    return (
        edges.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity"),
        members.toDF("doc_id", "representative"),
    )


def _build_index(docs: DataFrame, width: int, similarity: float) -> _SimilarityIndex:
    threshold = Fraction(similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    members, sets = build_prefix_index(texts, width, threshold)
    buckets = store(_build_candidate_buckets(sets, threshold))
    candidate_sets = sets.join(buckets.select("set_id").distinct(), "set_id").select(
        "row_key", "set_id", "digest"
    )
    signatures = texts.join(candidate_sets, "row_key").mapInArrow(
        partial(_compute_signatures, width), _SIGNATURES_SCHEMA
    )
    return _SimilarityIndex(
        threshold, members, sets, buckets, store(signatures.dropDuplicates(["set_id"]))
    )


def _assign_row_groups(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Return each row's `row_key` and `size`, with the `first_row` and `group_size` of its group."""
    index = _build_index(docs, width, similarity)
    initial_groups, cross_group_blocks = _build_initial_groups(index)
    merged_groups = _compute_components(
        _find_edges(
            _tiles(
                split_skewed_blocks(
                    cross_group_blocks, index.signatures, index.threshold
                )
            ),
            index,
        )
    )
    grouped = _relabel_groups(
        _relabel_groups(
            index.sets.withColumn("group", F.col("set_id")), initial_groups
        ),
        merged_groups,
    )
    group_stats = grouped.groupBy("group").agg(
        min_row_key().alias("first_row"), F.sum("copies").alias("group_size")
    )
    by_digest = store(
        lookup_join(grouped, group_stats, ["group"]).select(
            "digest", "first_row", "group_size"
        )
    )
    release_materialized(
        index.sets, index.circles, index.signatures, initial_groups, merged_groups
    )
    singleton_defaults = {
        "first_row": F.coalesce("first_row", "row_key"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return lookup_join(index.members, by_digest, ["digest"]).withColumns(
        singleton_defaults
    )


def _build_initial_groups(index: _SimilarityIndex) -> tuple[DataFrame, DataFrame]:
    """Return the materialized groups found with a bounded number of comparisons per member, and the cross-group blocks."""
    groups = _compute_components(
        _find_edges(_tiles(_build_pivot_blocks(index.circles)), index)
    )
    cross_group_blocks = store(_build_cross_group_blocks(index.circles, groups))
    probe_tiles = _assign_probe_tiles(cross_group_blocks)
    if probe_tiles.isEmpty():
        return groups, cross_group_blocks
    probe_components = _compute_components(
        _find_edges(probe_tiles, index, likeliest_only=True)
    )
    merged_groups = store(
        expand_components(probe_components, groups.toDF("node", "merged_into"))
        .union(probe_components)
        .distinct()
    )
    release_materialized(groups, cross_group_blocks, probe_components)
    return merged_groups, _build_cross_group_blocks(index.circles, merged_groups)


def _build_candidate_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to candidate buckets, returning rows of `pivot`, `set_id`, `size` and `host`.

    Every similar pair shares a bucket in which the smaller set is on the left side (`host`). Sets with the same prefix
    key and size band are bucketed under their minimum left-side id, the pivot. Near duplicates share many keys but few
    pivots, so this merges most redundant buckets. The positional filter drops a set if the key comes so late in its
    order that the remaining shingles could not reach the threshold even with the smallest left-side set.
    """
    size_band = F.floor(F.log("size") / math.log(max(1 / threshold, 1.1) * 1.001))
    suffix_length = F.expr(
        f"(size * {threshold.numerator} - 1) DIV {threshold.denominator}"
    )
    with_counts = sets.withColumn("recurring", F.size("prefix") + suffix_length)
    prefix_keys = with_counts.select(
        "set_id",
        "size",
        "host_keys",
        "recurring",
        F.posexplode("prefix").alias("place", "key"),
    )
    with_bands = prefix_keys.withColumn(
        "band", F.explode(F.array(size_band, size_band - 1))
    )
    with_sides = with_bands.withColumn(
        "host", (F.col("place") < F.col("host_keys")) & (F.col("band") == size_band)
    )
    pivot = F.when(
        F.min("set_id") < F.max("set_id"), F.min(F.when(F.col("host"), F.col("set_id")))
    )
    min_left_size = F.min(F.when(F.col("host"), F.col("size"))).alias("least_host")
    pivots = (
        with_sides.groupBy("key", "band")
        .agg(pivot.alias("pivot"), min_left_size)
        .filter(F.col("pivot").isNotNull())
    )
    positional_filter = max_candidate_size(
        threshold, F.col("recurring") - F.col("place")
    ) >= F.col("least_host")
    buckets = shuffle_lookup_join(with_sides, pivots, ["key", "band"]).filter(
        positional_filter
    )
    return buckets.groupBy("pivot", "set_id", "size").agg(F.max("host").alias("host"))


def _build_pivot_blocks(buckets: DataFrame) -> DataFrame:
    is_pivot = F.col("set_id") == F.col("pivot")
    return buckets.withColumns(
        {"meeting": F.col("pivot"), "host": is_pivot, "group": F.col("set_id")}
    )


def _build_cross_group_blocks(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Build two blocks per bucket, so that its largest group is never compared with itself.

    Left-side sets outside that group are compared with all members, and those inside it only with members outside it.
    """
    non_pivots = buckets.filter(F.col("set_id") != F.col("pivot")).withColumn(
        "group", F.col("set_id")
    )
    members = _relabel_groups(non_pivots, groups)
    largest_if_multiple = F.when(
        F.count("*") > 1, F.max(F.struct("count", "group"))["group"]
    ).alias("largest")
    largest_groups = (
        members.groupBy("pivot", "group")
        .count()
        .groupBy("pivot")
        .agg(largest_if_multiple)
    )
    multi_group_members = shuffle_lookup_join(
        members, largest_groups.dropna(), ["pivot"]
    )
    in_largest = F.col("group") == F.col("largest")

    def build_assignment(
        left_in_largest: Column | bool, is_left: bool, include: Column | bool
    ) -> Column:
        block_id = F.xxhash64("pivot", F.lit(left_in_largest))
        return F.struct(
            block_id.alias("meeting"),
            F.lit(is_left).alias("host"),
            F.lit(include).alias("taken"),
        )

    assignments = F.array(
        build_assignment(in_largest, True, F.col("host")),
        build_assignment(False, False, True),
        build_assignment(True, False, ~in_largest),
    )
    return multi_group_members.select(
        "set_id", "size", "group", F.inline(assignments)
    ).filter("taken")


def _find_edges(
    seats: DataFrame,
    index: _SimilarityIndex,
    every_link: bool = False,
    likeliest_only: bool = False,
) -> DataFrame:
    """Return enough edges (`a`, `b`) between groups to connect every similar left-right pair within a `tile`.

    With `likeliest_only`, each member is checked only against the candidate with the highest upper bound, so edges can
    be missed.
    """
    signatures = index.signatures
    threshold = index.threshold
    with_bitmaps = shuffle_lookup_join(
        seats, signatures.select("set_id", "bitmap"), ["set_id"]
    )
    member = F.struct("set_id", "size", "group", "host", "bitmap")
    tiles = with_bitmaps.groupBy("tile").agg(F.collect_list(member).alias("seats"))
    schema = ", ".join(f"{name} long" for name in ["tile", *_PAIR_COLUMNS])
    candidate_pairs = tiles.mapInArrow(
        partial(_filter_candidate_pairs, threshold, likeliest_only), schema
    )

    # Verify each pair in one of its tiles, so that a set's shingles are shuffled once per tile instead of once per pair.
    distinct_pairs = candidate_pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.min("tile").alias("tile")
    )
    pairs_by_tile = distinct_pairs.groupBy("tile").agg(
        F.collect_list(F.struct(*_PAIR_COLUMNS)).alias("pairs")
    )
    required_sets = pairs_by_tile.select(
        "*", F.posexplode(F.array_union("pairs.a", "pairs.b")).alias("place", "set_id")
    )
    required_sets = required_sets.withColumn(
        "pairs", F.when(F.col("place") == 0, F.col("pairs"))
    )
    sets_by_tile = shuffle_lookup_join(
        required_sets, signatures.select("set_id", "shingles"), ["set_id"]
    ).groupBy("tile")
    shingle_sets = F.collect_list(F.struct("set_id", "shingles")).alias("sets")
    tiles_to_verify = sets_by_tile.agg(
        F.first("pairs", ignorenulls=True).alias("pairs"), shingle_sets
    )
    return tiles_to_verify.mapInArrow(
        partial(_verify_candidate_pairs, threshold, every_link),
        "a long, b long, similarity double",
    )


def _with_strip_counts(seats: DataFrame, pairs_per_member: int = 0) -> DataFrame:
    """Keep blocks with more than `pairs_per_member`, and add each side's strip count (`host_strips`, `guest_strips`)."""
    tile_shingles = TILE_SHINGLES.get(seats.sparkSession)
    is_left = F.col("host")

    def count_strips(on_side: Column) -> Column:
        return F.least(
            F.ceil(
                F.sum(F.when(on_side, F.col("size") + _SET_OVERHEAD)) / tile_shingles
            ),
            F.count_if(on_side),
        )

    has_enough_pairs = F.count_if(is_left).cast("double") * F.count_if(
        ~is_left
    ) > pairs_per_member * F.count("*")
    strip_counts = seats.groupBy("meeting").agg(
        count_strips(is_left).alias("host_strips"),
        count_strips(~is_left).alias("guest_strips"),
        has_enough_pairs.alias("attended"),
    )
    return shuffle_lookup_join(
        seats, strip_counts.filter("attended").drop("attended"), ["meeting"]
    )


def _assign_probe_tiles(seats: DataFrame) -> DataFrame:
    """Hash each member of a large block to one tile. A set on the left of one tile and the right of another links them."""
    strip = F.pmod(
        F.xxhash64("meeting", "set_id", "host"),
        F.greatest("host_strips", "guest_strips"),
    )
    tile = F.xxhash64("meeting", strip).alias("tile")
    return _with_strip_counts(seats, _PROBE_PAIRS_THRESHOLD).select(
        tile, "set_id", "size", "group", "host"
    )


def _tiles(seats: DataFrame) -> DataFrame:
    """Hash-partition both sides of each block into strips, and create one tile per pair of left and right strips."""
    with_counts = _with_strip_counts(seats)
    is_left = F.col("host")
    opposite_strips = F.sequence(
        F.lit(0),
        F.when(is_left, F.col("guest_strips")).otherwise(F.col("host_strips")) - 1,
    )

    def strip_index(on_side: Column, count_column: str) -> Column:
        return F.when(on_side, F.pmod(F.xxhash64("set_id"), count_column)).otherwise(
            F.col("facing")
        )

    tile = F.xxhash64(
        "meeting",
        strip_index(is_left, "host_strips"),
        strip_index(~is_left, "guest_strips"),
    ).alias("tile")
    return with_counts.withColumn("facing", F.explode(opposite_strips)).select(
        tile, "set_id", "size", "group", "host"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return the connected components as a materialized table of `node` and `component`.

    Most edges form stars around their minimum node, so those are contracted first.
    """
    edges = store(edges.select("a", "b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("least")
    )
    merge_map = store(
        endpoints.groupBy("node").agg(F.min("least").alias("merged_into"))
    )
    contracted_components = connected_components(
        contract_edges(edges, merge_map), "a", "b"
    )
    components = store(expand_components(contracted_components, merge_map))
    release_materialized(edges, merge_map, contracted_components)
    return components


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components, {"group": "node"})
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _compute_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        hashes, offsets = compute_shingle_sets(batch["text"], width)
        bitmaps = [bitmap(shingles) for shingles in np.split(hashes, offsets[1:-1])]
        signatures = {
            "set_id": batch["set_id"],
            "bitmap": bitmaps,
            "shingles": to_binary_array(hashes, offsets),
        }
        yield pa.record_batch(signatures).filter(
            pc.equal(batch["digest"], compute_set_digests(hashes, offsets))
        )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap whose length is a power of two proportional to the set size.

    XOR-folding it in half gives the same set's bitmap at half the length.
    """
    num_bits = max(2 ** (len(shingles) * _BITS_PER_SHINGLE - 1).bit_length(), 128)
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def overlap_upper_bounds(
    bitmaps: list[bytes],
    sizes: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each left-right overlap. Every differing bit implies a shingle in only one of the sets."""
    num_words = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(set_bitmap, np.uint64).reshape(-1, num_words)
            )
            for set_bitmap in bitmaps
        ]
    )
    hamming_distances = np.bitwise_count(
        folded[left_indices, None] ^ folded[right_indices]
    ).sum(axis=2, dtype=np.int64)
    min_sizes = np.minimum.outer(sizes[left_indices], sizes[right_indices])
    return np.minimum(
        (sizes[left_indices, None] + sizes[right_indices] - hamming_distances) // 2,
        min_sizes,
    )


def _meets_threshold(
    threshold: Fraction, overlap: np.ndarray | int, total_size: np.ndarray | int
) -> np.ndarray | bool:
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def _best_candidate_mask(scores: np.ndarray) -> np.ndarray:
    """Return a mask that selects the argmax of each row and of each column."""
    mask = np.zeros(scores.shape, bool)
    mask[np.arange(scores.shape[0]), scores.argmax(axis=1)] = True
    mask[scores.argmax(axis=0), np.arange(scores.shape[1])] = True
    return mask


def _filter_candidate_pairs(
    threshold: Fraction, likeliest_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_arrays = [np.empty((1 + len(_PAIR_COLUMNS), 0), np.int64)]
        for tile, members in zip(batch["tile"].to_pylist(), batch["seats"]):
            ids, sizes, groups, is_left, bitmaps = (
                field.to_numpy(False) for field in members.values.flatten()
            )
            left_indices = np.flatnonzero(is_left)
            right_indices = np.flatnonzero(~is_left)
            bounds = overlap_upper_bounds(bitmaps, sizes, left_indices, right_indices)
            total_sizes = sizes[left_indices, None] + sizes[right_indices]
            is_candidate = _meets_threshold(threshold, bounds, total_sizes) & (
                groups[left_indices, None] != groups[right_indices]
            )
            if likeliest_only and is_candidate.any():
                is_candidate &= _best_candidate_mask(
                    is_candidate * bounds / total_sizes
                )
            rows, columns = np.nonzero(is_candidate)
            left = left_indices[rows]
            right = right_indices[columns]
            a, b = np.where(ids[left] < ids[right], [left, right], [right, left])
            pair_arrays.append(
                [np.full(len(a), tile), ids[a], ids[b], groups[a], groups[b]]
            )
        yield pa.record_batch(
            list(np.concatenate(pair_arrays, axis=1)), ["tile", *_PAIR_COLUMNS]
        )


def _verify_candidate_pairs(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["pairs"], batch["sets"])
        edges = [
            edge
            for pairs, sets in tiles
            for edge in _verify_tile_pairs(pairs, sets, threshold, every_link)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(edges, _EDGE_TYPE))


def _verify_tile_pairs(
    pairs: pa.ListScalar, sets: pa.ListScalar, threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    """Verify a tile's pairs by exact similarity. Unless `every_link` is set, union-find skips already connected pairs."""
    ids, buffers = (field.to_pylist() for field in sets.values.flatten())
    shingles = {
        set_id: np.frombuffer(buffer, np.uint64) for set_id, buffer in zip(ids, buffers)
    }
    parents: dict[int, int] = {}

    def find_root(group: int) -> int:
        while group in parents:
            group = parents[group]
        return group

    for a, b, *groups in zip(
        *(field.to_numpy().tolist() for field in pairs.values.flatten())
    ):
        min_root, max_root = sorted(map(find_root, groups))
        if min_root != max_root:
            shingles_a, shingles_b = shingles[a], shingles[b]
            overlap = np.count_nonzero(
                shingles_b.take(np.searchsorted(shingles_b, shingles_a), mode="clip")
                == shingles_a
            )
            if _meets_threshold(threshold, overlap, len(shingles_a) + len(shingles_b)):
                yield min_root, max_root, overlap / (
                    len(shingles_a) + len(shingles_b) - overlap
                )
                if not every_link:
                    parents[max_root] = min_root
