import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.documents import make_documents_df, edge_case_rows, random_prose
from tests.support import assert_same_rows
from touchline.llm import repeats
from touchline.llm.bwt import ShardMerge, compute_shard_bwts
from touchline.llm.corpus import read_corpus_table
from touchline.llm.minimizers import split_into_segments
from touchline.llm.queries import repeated_passages
from touchline.llm.repeats import MAX_SEGMENTS_PER_ANCHOR, remove_repeats

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 2**64 - 1]), max_size=12), min_size=1, max_size=4
)


def reference_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def collect_result_rows(df):
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 5))
def test_shard_merge_matches_full_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    shard_bwts = [
        compute_shard_bwts(
            np.array(
                [symbol for string in shard for symbol in [*string, 0]], np.uint64
            ),
            np.array([len(string) + 1 for string in shard]),
            np.array([len(shard)]),
        )
        for shard in shards
    ]
    row_counts = np.array([len(string) + 1 for string in strings])
    shard_sizes = np.array([len(shard) for shard in shards])
    merge = ShardMerge(*map(np.concatenate, zip(*shard_bwts)), row_counts, shard_sizes)
    actual = defaultdict(set)
    expected = defaultdict(set)
    for row, interval in zip(
        *merge.repeated_intervals(depth, np.zeros(len(strings), bool))
    ):
        actual[interval].add((merge.string[row], merge.position[row]))
    for string_id, string in enumerate(strings):
        for position in range(len(string) - depth + 1):
            expected[tuple(string[position : position + depth])].add(
                (string_id, position)
            )
    assert list(actual.values()) == [
        occurrences
        for _, occurrences in sorted(expected.items())
        if len(occurrences) > 1
    ]


def test_adjacent_windows_share_a_segment():
    data = random_prose("segments", 20_000).encode()
    segments = split_into_segments(data, np.array([0, len(data)]), window=200, gram=48)
    windows_per_segment = segments.end - segments.start - 199
    assert (
        windows_per_segment.sum() == len(data) - 199 and windows_per_segment.mean() > 70
    )


@pytest.mark.parametrize("anchor_segments", [1024, 2])
def test_remove_repeats_matches_brute_force_reference(
    spark, configure, anchor_segments
):
    configure({MAX_SEGMENTS_PER_ANCHOR.key: str(anchor_segments)})
    rng = random.Random(0)
    source = random_prose("source", 1500)
    rows = [
        *edge_case_rows(),
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "xyz" * 400),
        (4, "\0" * 199),
        (5, "é" + "\0" * 200),
    ]
    rows += [
        (6, random_prose("long", 200_000)[700_000:700_300]),
        (7, f"{random_prose(7, 40)}|{random_prose(7, 40)}"),
    ]
    for doc_id in range(10, 90):
        start = rng.randrange(len(source))
        rows.append(
            (
                doc_id,
                random_prose(doc_id, rng.randint(0, 9))
                + source[start : start + rng.randint(150, 420)]
                + "#",
            )
        )
    for length in (199, 200, 201):
        shared_text = "".join(rng.choices("abcdefgh", k=length))
        rows += [
            (1000 * length + offset, str(offset) * offset + shared_text + str(offset))
            for offset in range(9)
        ]
    assert_same_rows(
        collect_result_rows(remove_repeats(make_documents_df(spark, rows))),
        reference_repeats(rows, 200),
    )


@pytest.mark.parametrize("window", [8, 11, 12])
def test_short_windows_over_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("\0b", k=rng.randint(0, 40))))
        for doc_id in range(2 ** (window - 5))
    ]
    assert_same_rows(
        collect_result_rows(remove_repeats(make_documents_df(spark, rows), window)),
        reference_repeats(rows, window),
    )


def test_long_periodic_text_avoids_row_explosion(spark):
    rows = [(1, "<" + "a" * 2_000_000 + ">"), (2, "word " * 400_000)]
    batch = pa.record_batch(
        {
            "row_key": [1, 2],
            "data": [text.encode() for _, text in rows],
            "copies": [1, 1],
        }
    )
    assert sum(map(len, repeats._extract_segment_occurrences(200, 48, [batch]))) < 20
    expected = [
        (1, 2_000_002, [(1, 2_000_001)], b"<>"),
        (2, 2_000_000, [(0, 2_000_000)], b""),
    ]
    assert_same_rows(
        collect_result_rows(remove_repeats(make_documents_df(spark, rows))), expected
    )


def test_segment_key_is_128_bit_hash_of_full_content():
    data = random_prose("digests", 300).encode()
    (occurrences,) = repeats._extract_segment_occurrences(
        200, 48, [pa.record_batch({"row_key": [1], "data": [data], "copies": [1]})]
    )
    assert len(occurrences) > 10
    for occurrence in occurrences.to_pylist():
        content = data[occurrence["start"] : occurrence["start"] + occurrence["length"]]
        assert np.array(
            [occurrence["high"], occurrence["low"]]
        ).tobytes() == xxhash.xxh3_128_digest(content)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        collect_result_rows(remove_repeats(make_documents_df(spark, rows))),
        reference_repeats(rows, 200),
    )


def test_repeated_passages_query_matches_brute_force_reference(spark, medium_data):
    rows = read_corpus_table(spark, medium_data).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeats(rows, 200)
    ]
    assert_same_rows(repeated_passages(spark, medium_data), expected)
