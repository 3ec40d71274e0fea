"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import random_prose
from tests.support import assert_same_rows, get_executed_plan
from touchline.llm import prefix_trie
from touchline.llm.prefix_trie import build_trie, fingerprint_endings, with_last_turns
from touchline.settings import MIN_BLOCK_ROWS

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONFLICTING_COLUMNS = (
    "place",
    "depth",
    "hash",
    "content",
    "words",
    "digest",
    "node",
    "parent",
    "_block",
)


def make_turns_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )


def make_turns_df(spark, rows):
    return (
        spark.createDataFrame(make_turns_table(rows))
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("junk")))
        .repartition(3)
    )


def to_turn_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def reference_trie(conversations):
    """Enumerate every prefix to build the expected nodes, each with the IDs of the conversations that end there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_words = Counter()
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[node], node[:-1] if node else None
        leaf_counts[node] += not child_counts[node]
        saved_words[node] += (
            (len(ids) - 1) * len(node[-1][1].encode().split()) if node else 0
        )
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_words[parent] += saved_words[node]
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = ids_by_prefix[parent][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                len(ids),
                child_counts[node],
                leaf_counts[node],
                saved_words[node],
                ending_ids,
            )
        )
    return rows


def assert_trie(trie, conversations):
    result_df = trie.nodes.join(fingerprint_endings(trie.endings), "node", "left").drop(
        "node"
    )
    expected = [
        (*row, sha256(ids.encode()).hexdigest() if ids else None)
        for *row, ids in reference_trie(conversations)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_turns", [1, 4, 50])
def test_trie_matches_brute_force(spark, block_turns):
    rng = random.Random(2)
    turn_pool = [("user", "hi there"), ("bot", "hi there"), ("user", "a\tb\nc d")]
    conversations = {
        n: rng.choices(turn_pool, [6, 1, 1], k=rng.randint(0, 14))
        for n in range(-20, 300)
    }
    conv_ids_df = spark.createDataFrame(
        pa.table({"conv_id": [*conversations, 5, None]})
    )
    assert_trie(
        build_trie(
            make_turns_df(spark, to_turn_rows(conversations)), conv_ids_df, block_turns
        ),
        conversations,
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_turn = ("user", random_prose("long", 200_000))
    conversations = {
        1: [(None, None), ("", "x")],
        2: [("", ""), (None, "x"), long_turn],
        3: [("a:", "b")],
        4: [("a", ":b")],
        2**62: [("", None), ("", "x"), long_turn, ("", "")],
    }
    rows = [
        *to_turn_rows(conversations),
        (None, 0, "user", "lost"),
        (5, -3, "", "x"),
        (5, -3, "", "x"),
        (5, None, "", ""),
    ]
    rows += [
        (6, 1, "u", "p"),
        (6, 1, "u", "q"),
        (7, None, "u", "q"),
        (7, None, "u", "p"),
    ]
    tied_turns = [("u", "p"), ("u", "q")]
    conversations |= {5: [("", ""), ("", "x"), ("", "x")], 6: tied_turns, 7: tied_turns}
    assert_trie(build_trie(make_turns_df(spark, rows)), conversations)


def test_splits_large_duplicate_groups_and_long_conversations(spark, configure):
    configure({MIN_BLOCK_ROWS.key: 40})
    long_conversation = [("user", f"turn {n}") for n in range(500)]
    conversations = {7**20 - 3**n % 10**15: long_conversation[:2] for n in range(400)}
    conversations |= {
        1: long_conversation,
        2: [*long_conversation[:333], ("bot", "enough")],
    }
    trie = build_trie(make_turns_df(spark, to_turn_rows(conversations)))
    assert_trie(trie, conversations)
    assert "MapInArrow" in get_executed_plan(fingerprint_endings(trie.endings))


def test_splits_only_blocks_that_diverge_from_a_sibling(spark):
    letters_by_id = {1: "abcdefghijkl", 2: "abcdefXYijkl", 3: "Zbcd"}
    rows = to_turn_rows(
        {
            conv_id: [("user", letter) for letter in letters]
            for conv_id, letters in letters_by_id.items()
        }
    )
    segments_df = prefix_trie._split_overlapping_blocks(
        prefix_trie._deduplicate_blocks(
            prefix_trie._split_into_blocks(make_turns_df(spark, rows), 4)
        )
    )
    expected = [
        (1, 4),
        (1, 4),
        (5, 1),
        (6, 1),
        (7, 1),
        (7, 1),
        (8, 1),
        (8, 1),
        (9, 4),
        (9, 4),
    ]
    assert_same_rows(segments_df.select("depth", F.size("path")), expected)


def test_reconstructs_conversations_from_deduplicated_nodes(spark):
    rng = random.Random(3)
    turn_pool = [
        ("user", "hi"),
        ("bot", "hi"),
        (None, None),
        ("", ""),
        ("bot", random_prose("long", 5000)),
    ]
    conversations = {n: rng.choices(turn_pool, k=rng.randint(1, 7)) for n in range(60)}
    turns_df = make_turns_df(
        spark,
        [
            *to_turn_rows(conversations),
            (None, 0, "user", "lost"),
            *[(60, None, "user", "hi")] * 2,
        ],
    )
    conversations[60] = [("user", "hi")] * 2
    trie = build_trie(turns_df)
    nodes = with_last_turns(trie.nodes, turns_df).collect()
    assert len(nodes) == len(reference_trie(conversations))
    by_position = {(node.conv_id, node.depth): node for node in nodes}
    by_digest = {node.node: node for node in nodes}

    def build_path(node):
        return [
            *(
                build_path(by_position[node.parent_conv_id, node.depth - 1])
                if node.depth
                else []
            ),
            (node.role, node.text),
        ]

    assert {
        conv_id: build_path(by_digest[end_digest])
        for conv_id, end_digest in trie.endings.collect()
    } == {
        conv_id: [(None, None), *((role or "", text or "") for role, text in turns)]
        for conv_id, turns in conversations.items()
    }


def test_empty_input_has_no_root_node(spark):
    trie = build_trie(make_turns_df(spark, []))
    assert with_last_turns(trie.nodes, make_turns_df(spark, [])).collect() == []
    assert trie.nodes.collect() == fingerprint_endings(trie.endings).collect() == []
