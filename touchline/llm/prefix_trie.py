"""Build a prefix trie of conversation turns and compute the tokens saved by processing each shared turn once.

Conversations are split into blocks of a few turns and grouped by the digests of their successive blocks. A block whose
first turn differs from those of all its siblings is a linear chain of nodes and is kept intact. Only siblings that
share a first turn and then diverge are regrouped turn by turn. Both cases produce segments: runs of turns shared by the
same set of conversations.

A prefix is identified by the sum of 96-bit hashes of its turns and their depths. Because the digest is a sum, no task
has to hold a whole conversation, and a node gets the same digest whether it is computed per block or per turn. Building
the trie reads the texts once and never shuffles them.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.llm.corpus import store, text_or_empty, split_words
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import (
    BLOCK,
    LAST_BLOCK,
    split_into_blocks,
    top_n_per_key,
    with_row_number,
    with_running_sum,
)
from touchline.sources.scratch import release_materialized

_DIGEST_TYPE = "decimal(38, 0)"
_ROOT_ID = 0
_SUBTREE_SUM_COLUMNS = ("forks", "saved")
_TURN_ORDER = ("is_numbered", "turn", "content")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per distinct prefix in `nodes`, and the terminal `node` of each `conv_id` in `endings`.

    A node's members are the conversations that start with its prefix. The root has depth 0 and no parent. The columns
    of `nodes` are:

    - `conv_id`: the smallest member id; that conversation contains the node's turn at position `depth`.
    - `parent_conv_id`: the `conv_id` of the parent node.
    - `n_convs`: the number of members.
    - `n_children`: the number of child nodes.
    - `n_leaves`: the number of leaves in the subtree.
    - `saved_tokens`: the duplicated words in the subtree, counted for every member but one.
    - `node`: the digest of the prefix.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, turns_per_block: int = 4
) -> PrefixTrie:
    """Build the trie from rows with `conv_id`, `turn`, `role` and `text`. `turns_per_block` affects performance only.

    `conversations` may list additional `conv_id`s; those without turns belong only to the root.

    A null role or text is treated as empty, and long texts and conversations are not truncated. A null `turn` sorts
    first. Ties on turn number are broken by SHA-256, so the order is consistent across conversations, and a duplicate
    row counts as a repeated turn. Rows with a null `conv_id` are dropped. With no conversations the trie is empty and
    has no root. Other columns are ignored.
    """
    if turns_per_block < 1:
        raise ValueError(f"a block needs at least one turn, not {turns_per_block}")
    blocks = _split_into_blocks(turns, turns_per_block)
    block_digests = blocks.select("conv_id", "digest")
    if conversations is not None:
        block_digests = block_digests.union(
            conversations.select(
                F.col("conv_id").cast("long"), F.lit(_ROOT_ID)
            ).dropna()
        )
    endings = store(block_digests.groupBy("conv_id").agg(F.sum("digest").alias("node")))

    distinct_blocks = _deduplicate_blocks(blocks)
    segments = store(
        _split_overlapping_blocks(distinct_blocks).unionByName(
            _build_root_segment(endings)
        )
    )
    release_materialized(blocks, distinct_blocks)
    return PrefixTrie(_explode_segments(segments), endings)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn; both are null for the root.

    `nodes` may be any subset of the trie built from `turns`. Given all nodes, the result contains each shared turn
    once, and a conversation is the path from the root to its terminal node. A null role or text is returned as an
    empty string. Turns are sorted using their digests, so the sort does not include the texts.
    """
    cleaned_turns = _clean_turns(turns)
    turn_depths = with_row_number(
        store(cleaned_turns.select("conv_id", *_TURN_ORDER)),
        ["conv_id"],
        _TURN_ORDER,
        "depth",
    )
    distinct_turns = top_n_per_key(
        cleaned_turns, ["conv_id", "content"], [F.col("turn")], 1, "use"
    )
    nodes_with_content = lookup_join(
        nodes, turn_depths.select("conv_id", "depth", "content"), ["conv_id", "depth"]
    )
    return lookup_join(
        nodes_with_content,
        distinct_turns.select("conv_id", "content", "role", "text"),
        ["conv_id", "content"],
    ).drop("content")


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null `conv_id`, fill the remaining nulls, and add the `_TURN_ORDER` sort columns."""
    role = F.coalesce(F.col("role"), F.lit(""))
    text = text_or_empty()
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNotNull().alias("is_numbered"),
        F.coalesce(F.col("turn"), F.lit(0)).alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "content"
        ),
        role.alias("role"),
        text.alias("text"),
    )


def _split_into_blocks(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Materialize each conversation's blocks, with the `depth` of the first turn, the `turns` and their `digest`."""
    word_count = F.size(split_words(F.col("text"))).cast("long").alias("words")
    turn_stats = store(_clean_turns(turns).select("conv_id", *_TURN_ORDER, word_count))
    numbered = with_row_number(turn_stats, ["conv_id"], _TURN_ORDER, "place", first=0)
    hash_96bit = F.xxhash64("place", "content").cast(
        "decimal(20, 0)"
    ) * 2**32 + F.hash("place", "content")
    hashed = numbered.withColumn("hash", hash_96bit.cast(_DIGEST_TYPE))
    per_block = hashed.groupBy(
        "conv_id",
        (F.col("place") - F.col("place") % turns_per_block + 1).alias("depth"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "hash", "words")))
    blocks = store(
        per_block.agg(sorted_turns.alias("turns"), F.sum("hash").alias("digest"))
    )
    release_materialized(turn_stats)
    return blocks


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Merge identical blocks with the same prefix into materialized segments, each with its node digests in `path`."""
    cumulative = with_running_sum(
        blocks, ["conv_id"], ["depth"], "end", F.col("digest")
    )
    grouped = cumulative.groupBy(
        (F.col("end") - F.col("digest")).alias("parent"), "end", "depth", "turns"
    )
    distinct_blocks = grouped.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    path = F.transform(
        "turns", lambda _, i: _prefix_sum(F.col("turns.hash"), i + 1, F.col("parent"))
    )
    return store(
        distinct_blocks.select(
            "parent", "depth", path.alias("path"), "turns.words", "conv_id", "n_convs"
        )
    )


def _split_overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks that share their first node into deduplicated single-turn segments, and keep the others intact."""
    blocks = blocks.withColumn("first", F.col("path")[0])
    shared_first_nodes = store(
        blocks.groupBy("first").count().filter(F.col("count") > 1).select("first")
    )
    diverging = lookup_join(blocks, shared_first_nodes, ["first"], "left_semi").select(
        "*", F.posexplode("path").alias("step", "node")
    )
    step = F.col("step")
    single_turns = diverging.groupBy(
        F.coalesce(F.get("path", step - 1), "parent").alias("parent"),
        (F.col("depth") + step).alias("depth"),
        F.array("node").alias("path"),
        F.array(F.col("words")[step]).alias("words"),
    ).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return (
        lookup_join(blocks, shared_first_nodes, ["first"], "left_anti")
        .drop("first")
        .unionByName(single_turns)
    )


def _build_root_segment(endings: DataFrame) -> DataFrame:
    root_stats = endings.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    ).filter("n_convs > 0")
    path = F.array(F.lit(_ROOT_ID).cast(_DIGEST_TYPE))
    return root_stats.withColumns(
        {"parent": F.lit(None), "depth": F.lit(0), "path": path, "words": F.lit([0])}
    )


def _explode_segments(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per node.

    Only segments with multiple members can branch, save tokens, or have a different `conv_id` from a child segment.
    """
    child_counts = segments.groupBy(F.col("parent").alias("end")).agg(
        F.count("*").alias("children")
    )
    with_end = segments.withColumn("end", F.element_at("path", -1))
    with_children = store(
        lookup_join(with_end, child_counts, ["end"]).fillna(0, "children")
    )
    release_materialized(segments)
    shared_segments = with_children.filter(F.col("n_convs") > 1)
    fork_count = F.greatest(F.col("children") - 1, F.lit(0)).alias("forks")
    segment_stats = shared_segments.select(
        "end",
        "parent",
        "conv_id",
        fork_count,
        _words_saved_before(F.size("words")).alias("saved"),
    )
    subtree_sums = _compute_subtree_sums(segment_stats)
    with_sums = lookup_join(
        with_children, subtree_sums.select("end", *_SUBTREE_SUM_COLUMNS), ["end"]
    ).fillna(0, list(_SUBTREE_SUM_COLUMNS))
    with_parent_id = lookup_join(
        with_sums,
        subtree_sums.select("end", F.col("conv_id").alias("above")),
        {"parent": "end"},
    )

    step = F.col("step")
    parent_conv_id = F.when(
        F.col("depth") > 0, F.coalesce(F.when(step == 0, F.col("above")), "conv_id")
    )
    return with_parent_id.select(
        "*", F.posexplode("path").alias("step", "node")
    ).select(
        "conv_id",
        (F.col("depth") + step).alias("depth"),
        parent_conv_id.alias("parent_conv_id"),
        "n_convs",
        F.when(step == F.size("path") - 1, F.col("children"))
        .otherwise(1)
        .alias("n_children"),
        (F.col("forks") + 1).alias("n_leaves"),
        (F.col("saved") - _words_saved_before(step)).alias("saved_tokens"),
        "node",
    )


def _compute_subtree_sums(segments: DataFrame) -> DataFrame:
    """Sum `_SUBTREE_SUM_COLUMNS` over each subtree using pointer doubling.

    Each iteration adds a segment's sums to the ancestor it points to, then doubles the distance of that pointer.
    """
    to_release = []
    while True:
        observation = Observation()
        segments = store(
            segments.observe(observation, F.count("parent").alias("pointers"))
        )
        release_materialized(*to_release)
        if not observation.get["pointers"]:
            return segments
        to_release = [segments]
        with_grandparent = lookup_join(
            segments,
            segments.select("end", F.col("parent").alias("further")),
            {"parent": "end"},
        )
        contributions = segments.filter(F.col("parent").isNotNull()).select(
            F.col("parent").alias("end"), *_SUBTREE_SUM_COLUMNS
        )
        grouped = (
            with_grandparent.drop("parent")
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("end")
        )
        sums = (F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS)
        segments = grouped.agg(
            F.max("further").alias("parent"), F.max("conv_id").alias("conv_id"), *sums
        )


def _words_saved_before(step: Column) -> Column:
    return (F.col("n_convs") - 1) * _prefix_sum(
        F.col("words"), step, F.lit(0).cast("long")
    )


def _prefix_sum(values: Column, length: Column, initial: Column) -> Column:
    return F.aggregate(F.slice(values, 1, length), initial, lambda acc, x: acc + x)


def fingerprint_endings(endings: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per `node`: the hash of the ids that end there, in decimal, ascending and comma-separated.

    For a skewed node, the ids are sorted and serialized in blocks across many tasks. SHA-256 cannot be parallelized, so
    a single task then streams those blocks through the hash without holding them all in memory.
    """
    blocks = split_into_blocks(endings, ["node"], ["conv_id"])
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    id_blocks = blocks.rows.groupBy("node", BLOCK, LAST_BLOCK).agg(
        joined_ids.alias("ids")
    )
    single_block_hashes = id_blocks.filter(F.col(LAST_BLOCK) == 0).select(
        "node", F.sha2("ids", 256).alias("ends_sha256")
    )
    if not blocks.any_split:
        return single_block_hashes
    skewed_blocks = (
        id_blocks.filter(F.col(LAST_BLOCK) > 0)
        .repartition("node")
        .sortWithinPartitions("node", BLOCK)
    )
    return single_block_hashes.union(
        skewed_blocks.mapInArrow(
            _hash_id_blocks, f"node {_DIGEST_TYPE}, ends_sha256 string"
        )
    )


def _hash_id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"])
    )
    for node, node_rows in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, ids) in enumerate(node_rows):
            digest.update(b"," if index else b"")
            digest.update(ids.as_buffer())
        yield pa.record_batch(
            {
                "node": pa.array([node], pa.decimal128(38)),
                "ends_sha256": [digest.hexdigest()],
            }
        )
