import random
import re
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)
from tests.support import assert_same_rows, get_executed_plan
from touchline.llm import crowds, jaccard_join
from touchline.llm import shingles as counting
from touchline.llm.corpus import read_corpus_table, row_key, store
from touchline.llm.crowds import MAX_PAIRS_PER_MEMBER, split_skewed_blocks
from touchline.llm.jaccard_join import (
    TILE_SHINGLES,
    bitmap,
    drop_near_duplicates,
    find_near_duplicate_groups,
    overlap_upper_bounds,
    find_similar_pairs,
)
from touchline.llm.queries import near_duplicates
from touchline.llm.shingles import MAX_DIRECT_KEY_RANGES, build_prefix_index


def shingles(text, width=5):
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def reference_duplicate_groups(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_sets[n]), min(ids[n], default=None), len(groups[n]))
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_texts(seed):
    """Generate variants of a few base texts through small random edits, so that many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        variants = [
            random_words(f"{seed} {cluster_id}", rng.choice([3, 8, 20, 60, 250]))
        ]
        for _ in range(rng.choice([1, 4, 40])):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(edited) // 30)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randint(0, 3)] = random_words(
                    rng.random(), rng.randint(0, 8)
                )
            variants.append(edited)
        texts += [" ".join(variant) for variant in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_boilerplate_texts(num_texts, pool_size):
    """Generate texts of eight sentences sampled from a small pool, so that no shingle is rare."""
    rng = random.Random(num_texts)
    sentences = [random_prose(f"stock {n}", 10 + n % 5) for n in range(pool_size)]
    return [(n, " ".join(rng.sample(sentences, 8))) for n in range(num_texts)]


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs produced by each `_tiles` call during the test."""
    original_tiles = jaccard_join._tiles
    pair_counts = []

    def tiles_spy(block_members):
        tile_pairs = (
            original_tiles(block_members)
            .groupBy("tile")
            .agg((F.count_if("host") * F.count_if(~F.col("host"))).alias("pairs"))
        )
        pair_counts.append(tile_pairs.agg(F.sum("pairs")).first()[0] or 0)
        return original_tiles(block_members)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(5, "0.75", 3000), (2, "0.6", 2**17), (1, "0.9", 1)],
)
def test_groups_match_brute_force(spark, configure, width, threshold, tile_shingles):
    configure({TILE_SHINGLES.key: str(tile_shingles)})
    rows = [
        *make_near_duplicate_texts(width),
        *edge_case_rows(),
        (2000, random_prose("long", 199_000)),
        (2001, random_prose("no id", 60)),
        (2002, " ONE\n"),
    ]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, float(threshold)
    )
    assert_same_rows(
        result_df, reference_duplicate_groups(rows, width, Fraction(threshold))
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_texts("pairs")
    set_ids = {shingles(text): doc_id for doc_id, text in reversed(rows) if text}
    scored_pairs = (
        (*sorted([set_ids[a], set_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(set_ids, 2)
    )
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, rows))
    assert_same_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_same_rows(
        members_df,
        [(doc_id, set_ids.get(shingles(text), doc_id)) for doc_id, text in rows],
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    at_threshold = random_words("tie", 44)
    below_threshold = random_words("below", 45)
    rows = [
        (1, " ".join(at_threshold)),
        (2, " ".join(at_threshold[:34])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:34])),
    ]
    rows += [
        (5, "Twice over"),
        (5, "Twice over"),
        (None, "twice  over"),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        deduped_df, make_documents_df(spark, [rows[n] for n in (0, 2, 3, 4, 7, 8, 9)])
    )


def test_bitmaps_never_underestimate_overlap_and_prune_disjoint_sets():
    rng = np.random.default_rng(0)
    universe = rng.integers(0, 2**63, 3000).astype(np.uint64)
    hash_sets = [
        np.unique(rng.choice(universe[:limit], size))
        for limit in (300, 3000)
        for size in (1, 200, 400, 400, 900)
    ]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    indices = np.arange(len(hash_sets))
    bounds = overlap_upper_bounds(
        [bitmap(hashes) for hashes in hash_sets], sizes, indices, indices
    )
    assert (
        bounds >= [[len(np.intersect1d(a, b)) for b in hash_sets] for a in hash_sets]
    ).all()
    disjoint_sets = [universe[:500], universe[500:1000]]
    assert (
        overlap_upper_bounds(
            list(map(bitmap, disjoint_sets)),
            np.array([500, 500]),
            indices[:1],
            indices[1:2],
        )
        < 250
    )


def test_comparisons_are_linear_for_large_group_and_common_passage(spark, comparisons):
    base = random_words("base", 300)
    passage = random_prose("passage", 100)
    rows = [
        (n, " ".join([*base[: n % 300], f"w{n}", *base[n % 300 :]]))
        for n in range(2000)
    ]
    rows += [(n, f"{passage} {random_prose(n, 25)}") for n in range(2000, 4000)]
    result_df = find_near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df, [(n, n if n >= 2000 else 0) for n in range(4000)])
    assert sum(comparisons) < 10 * len(rows)


def test_comparisons_are_linear_for_large_group_without_common_pivot(
    spark, comparisons
):
    rng = random.Random(3)
    base = random_words("loose", 120)
    rows = []
    for n in range(1200):
        edited = list(base)
        for position in rng.sample(range(len(base)), 2):
            edited[position] = f"w{n}"
        rows.append((n, " ".join(edited)))
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        reference_duplicate_groups(rows),
    )
    assert sum(comparisons) < 30 * len(rows)


def test_probing_assigns_each_set_in_large_block_to_one_bounded_tile(spark):
    sets_df = spark.range(5000).selectExpr(
        "bigint(id < 5) AS meeting", "id AS set_id", "100L AS size", "id AS group"
    )
    tiles_df = jaccard_join._assign_probe_tiles(
        sets_df.withColumn("host", F.explode(F.lit([True, False])))
    )
    side_counts = [
        row["count"] for row in tiles_df.groupBy("tile", "host").count().collect()
    ]
    assert sum(side_counts) == 2 * 4995 and max(side_counts) < 300


def test_prefixes_and_shingles_are_not_broadcast(spark, configure, monkeypatch):
    configure({MAX_PAIRS_PER_MEMBER.key: "1"})
    plans = {}

    def store_and_capture_plan(df):
        for column in {"pivot", "phrase"} & set(df.columns) - plans.keys():
            plans[column] = get_executed_plan(df)
        return store(df)

    monkeypatch.setattr(jaccard_join, "store", store_and_capture_plan)
    monkeypatch.setattr(crowds, "store", store_and_capture_plan)
    find_similar_pairs(
        make_documents_df(
            spark, [(n, f"{random_prose('copied', 60)} w{n}") for n in range(6)]
        )
    )
    assert "Broadcast" not in plans["pivot"]
    assert not re.search("BroadcastHashJoin .* Inner", plans["phrase"])


def test_splitting_skewed_blocks_preserves_all_similar_pairs(spark, configure):
    configure({MAX_PAIRS_PER_MEMBER.key: "2"})
    texts = [
        text
        for _, text in [
            *make_boilerplate_texts(500, 10),
            *make_near_duplicate_texts("crowds"),
        ]
    ]
    rows = list(enumerate({shingles(text): text for text in texts if text}.values()))
    shingle_sets = [shingles(text) for _, text in rows]
    scored_pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    expected_pairs = [pair for pair in scored_pairs if pair[2] >= 0.6]
    assert sum(j < 500 for _, j, _ in expected_pairs) > 100
    assert_same_rows(
        find_similar_pairs(make_documents_df(spark, rows), threshold=0.6)[0],
        expected_pairs,
    )


def test_splitting_boilerplate_blocks_reduces_comparisons_and_preserves_groups(
    spark, configure, comparisons
):
    rows = make_boilerplate_texts(2000, 14)
    rows += [(2000 + n, " ".join(text.split()[n % 30 :])) for n, text in rows[:200]]
    find_near_duplicate_groups(make_documents_df(spark, rows))
    configure({MAX_PAIRS_PER_MEMBER.key: "4"})
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        reference_duplicate_groups(rows),
    )
    _, pairs_without_split, _, pairs_with_split = comparisons
    assert pairs_with_split < pairs_without_split / 10


def test_unsplittable_skewed_block_is_unchanged(spark, configure):
    configure({MAX_PAIRS_PER_MEMBER.key: "1"})
    rows = [(7, n, 20, n, is_host) for n in range(30) for is_host in (True, False)]
    block_members = spark.createDataFrame(
        rows, "meeting long, set_id long, size long, group long, host boolean"
    )
    similar_sets = [
        (n, np.array([*range(19), 100 + n], np.int64).tobytes()) for n in range(30)
    ]
    signatures = spark.createDataFrame(similar_sets, "set_id long, shingles binary")
    assert_same_rows(
        split_skewed_blocks(block_members, signatures, Fraction(3, 4)), rows
    )


def test_relayed_and_direct_lookups_produce_same_prefixes(spark, configure):
    rows = [
        (
            n,
            f"a very common passage {random_prose(n % 5, 20)} {random_prose(n % 9, 10)} {random_prose(n, 3)}",
        )
        for n in range(60)
    ]
    texts_df = make_documents_df(spark, rows, partitions=20).select(row_key(), "text")
    _, direct_df = build_prefix_index(texts_df, 2, Fraction(1, 10))
    configure({MAX_DIRECT_KEY_RANGES.key: "1"})
    _, relayed_df = build_prefix_index(texts_df, 2, Fraction(1, 10))
    assert direct_df.count() == 60
    assert_same_rows(relayed_df.drop("set_id"), direct_df.drop("set_id"))


def test_lookup_requests_stay_batched_at_max_key_width(spark, monkeypatch):
    texts_df = make_documents_df(
        spark, [(n, random_prose(n, 50_000)) for n in range(8)], 1
    ).select(row_key(), "text")
    blocks_df = texts_df.mapInArrow(
        partial(counting._pack_blocks, 5, 49), counting._BLOCK_SCHEMA
    )
    map_in_arrow = type(blocks_df).mapInArrow
    captured_dfs = []
    monkeypatch.setattr(
        type(blocks_df),
        "mapInArrow",
        lambda *args: captured_dfs.append(map_in_arrow(*args)) or captured_dfs[-1],
    )
    counting._compute_key_ranks(
        blocks_df.withColumn("block", F.lit(0).cast("long")), 49
    )
    num_rows, num_keys = (
        captured_dfs[0].agg(F.count("*"), F.sum(F.length("uses") / 8)).first()
    )
    assert num_rows <= 8192 and num_keys > 390_000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_words(spark, rows):
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        reference_duplicate_groups(rows),
    )


def test_query_matches_brute_force(spark, small_data):
    rows = read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    assert_same_rows(
        near_duplicates(spark, small_data), reference_duplicate_groups(rows)
    )
