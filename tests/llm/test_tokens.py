"""Tests for token counts and token files, using the tokenizers library's full-text encoding as the reference."""

import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.documents import make_documents_df, edge_case_rows, random_prose
from tests.support import assert_same_rows, get_executed_plan
from touchline.llm.corpus import read_corpus_table
from touchline.llm.pretokens import (
    PieceEncoder,
    PieceTable,
    pack_piece_keys,
    read_tokenizer,
)
from touchline.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    token_counts,
    token_file_index,
)
from touchline.llm.rans import (
    IDS_PER_CHECKPOINT,
    CorruptBlockError,
    RansCodec,
    scale_frequencies,
)
from touchline.llm.token_counts import count_tokens, find_frequent_pieces
from touchline.llm.token_files import read_token_files, write_token_files

FRAGMENTS = [
    *"aJStéÀßÿ×÷0 \r\n\t'.<|=_\x00\x1c\x85\xa0 　̸́̌ΣİЖ漢😀²٣",
    *(
        "  ",
        "\n\n",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|eNDOFTEXt|>",
        "the",
        "10",
        "antidisestablish",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)
ROWS = [
    *edge_case_rows(),
    (1, "It's  <|endoftext|>\n\nthey'll 3.14 " * 3),
    (2, "x" * 5000),
]
ROWS += [(count, " a" * count) for count in (1024, 1025)]


@cache
def tools(name):
    return Tokenizer.from_str(read_tokenizer(name)), PieceEncoder(read_tokenizer(name))


@cache
def library_ids(name, text):
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_piece_encoding_matches_full_text_encoding(name, texts):
    encoder = tools(name)[1]
    ids, _ = encoder.encode(encoder.cut(pa.array(texts)).pieces)
    assert ids.tolist() == [
        token for text in texts for token in library_ids(name, text)
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer(COUNTING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = PieceEncoder(json.dumps(definition))
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    pieces = encoder.cut(pa.array(["one,two", "three"])).pieces
    assert (
        encoder.encode(pieces)[0].tolist()
        == tokenizer.encode("one,two").ids + tokenizer.encode("three").ids
    )


def test_piece_table_lookup_has_no_false_hits():
    pieces = pa.array([b"a", b"a\0", b"x" * 15, b"y" * 16])
    table = PieceTable.empty(10, np.uint8)
    table.put(pack_piece_keys(pieces), np.arange(1, 5))
    values, missing = table.get(
        pack_piece_keys(
            pa.concat_arrays([pieces, pa.array([b"a\0\0", b"x" * 14 + b"z"])])
        )
    )
    assert values[:3].tolist() == [1, 2, 3] and missing.tolist() == [3, 4, 5]


def expected_counts(rows):
    counts = (
        (doc_id, len((text or "").encode()), len(library_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in rows
    )
    return [(*row, row[2] > 1024) for row in counts]


@pytest.mark.parametrize("table_size", [0, 100])
def test_counts_do_not_depend_on_broadcast_table_size(spark, table_size):
    counts = count_tokens(
        make_documents_df(spark, ROWS), COUNTING_TOKENIZER, table_size=table_size
    )
    assert_same_rows(counts, expected_counts(ROWS))


def test_frequent_pieces_are_counted_across_all_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10"})
    texts_df = spark.range(0, 30_000, numPartitions=10).selectExpr(
        "concat(' often often seldom ', id) AS text"
    )
    top_pieces = find_frequent_pieces(texts_df, read_tokenizer(COUNTING_TOKENIZER), 2)
    assert top_pieces.to_pydict() == {
        "piece": [b" often", b" seldom"],
        "uses": [60_000, 30_000],
    }


def test_token_counts_query_matches_reference_without_shuffle(spark, small_data):
    counts = token_counts(spark, small_data)
    assert_same_rows(
        counts,
        expected_counts(
            read_corpus_table(spark, small_data).select("doc_id", "text").collect()
        ),
    )
    assert "Exchange" not in get_executed_plan(counts)


@pytest.mark.parametrize(
    "count", [0, 1, 31, 33, IDS_PER_CHECKPOINT, 3 * IDS_PER_CHECKPOINT + 5]
)
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_round_trips_full_blocks_and_slices(count, alphabet):
    ids = np.random.default_rng(count).zipf(1.2, count) % alphabet
    codec = RansCodec(scale_frequencies(np.bincount(ids, minlength=alphabet)))
    block = codec.encode(ids)
    for start, stop in [(0, None), (count // 2, count // 2 + 40), (count, None)]:
        assert codec.decode(block, start, stop).tolist() == ids[start:stop].tolist()


def test_rans_block_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.1, 400_000) % 5000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert len(RansCodec(scale_frequencies(counts)).encode(ids)) < 1.02 * entropy_bytes


def test_rans_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    codec = RansCodec(scale_frequencies(np.array([5, 3, 0, 1])))
    block = codec.encode(np.array([0, 1, 3] * 500))
    for corrupt_block in (
        block[:10],
        block[:-4],
        block[:-1] + bytes([block[-1] ^ 1]),
        block[:8] + b"\1" + block[9:],
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        RansCodec(scale_frequencies(np.array([1, 1, 1, 1]))).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.array([2]))


def test_token_files_contain_all_rows_in_doc_id_order(spark, output_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*ROWS, *((doc_id, random_prose(doc_id, 40)) for doc_id in range(10, 60))]
    write_token_files(
        make_documents_df(spark, rows), output_dir, TRAINING_TOKENIZER, end_id=1
    )
    actual = read_token_files(spark, output_dir).sort("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [
            (doc_id, [*library_ids(TRAINING_TOKENIZER, text), 1])
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


def test_token_file_index_query_matches_reference(spark, small_data):
    expected, offset = [], 0
    for doc in read_corpus_table(spark, small_data).sort("doc_id").collect():
        ids = np.array([*library_ids(TRAINING_TOKENIZER, doc.text), 1], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(token_file_index(spark, small_data), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, output_dir, rows):
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), COUNTING_TOKENIZER),
        expected_counts(rows),
    )
    write_token_files(
        make_documents_df(spark, rows), output_dir, TRAINING_TOKENIZER, end_id=70_000
    )
    assert_same_rows(
        read_token_files(spark, output_dir).select("doc_id", "ids"),
        [(row[0], [70_000]) for row in rows],
    )
