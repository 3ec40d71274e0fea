"""Write a corpus as a single entropy-coded stream of token ids, and read it back.

The output is a versioned folder, so writes are atomic. Each version holds two Parquet tables:

    frequencies   one row: the `frequencies` shared by all blocks, as little-endian 32-bit integers indexed by token id
    blocks        one row per block of whole documents: its `start` in the stream, `doc_ids`, `lengths`, and the
                  encoded ids as `data` in the `touchline.llm.rans` format; partitioned by `shard` in stream order

Parquet is only a container format here. It lets Spark commit, retry and split the files on any file system.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    slice_batches,
)
from touchline.llm.corpus import WIDE_ROW_PARQUET_OPTIONS, select_id_and_text, store
from touchline.llm.pretokens import (
    PieceEncoder,
    PieceTable,
    pack_piece_keys,
    read_tokenizer,
    get_worker_state,
)
from touchline.llm.rans import RansCodec, ids_crc32, scale_frequencies
from touchline.sources.scratch import release_materialized
from touchline.sources.versions import VersionedFolder

_BLOCK_TEXT_BYTES = 2 * 2**20
_BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, data binary, shard int"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Each cache entry holds a pre-token's token count and up to seven ids. The cache takes 67 MB per worker for 16-bit ids.
_CACHE_BITS = 21
_MAX_CACHED_IDS = 7


def write_token_files(
    docs_df: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each text without special tokens, append `end_id`, and write the ids in ascending `doc_id` order.

    A null or empty text produces only `end_id`, and a very long text produces an oversized block. Every input row is
    written: null ids sort first, and rows with the same id are ordered by a hash of their text. Empty input produces
    no blocks. Other columns are ignored.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError(f"end_id must lie between 0 and 2**24, not {end_id}")
    spark = docs_df.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_path)
    vocab_size = max(PieceEncoder(tokenizer_definition).id_count(), end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    tokenise = partial(
        _tokenise_partition,
        spark.sparkContext.broadcast({"definition": tokenizer_definition}),
        end_id,
        id_dtype,
    )
    uncompressed_df = store(
        select_id_and_text(docs_df)
        .sort("doc_id", F.xxhash64("text"))
        .mapInArrow(tokenise, _BLOCK_SCHEMA)
    )

    frequencies = scale_frequencies(_count_ids(uncompressed_df, vocab_size, id_dtype))
    broadcast = spark.sparkContext.broadcast(
        (frequencies, _compute_shard_offsets(uncompressed_df))
    )
    blocks_df = uncompressed_df.mapInArrow(
        partial(_compress_blocks, broadcast, id_dtype), _BLOCK_SCHEMA
    ).sortWithinPartitions("shard", "start")
    with VersionedFolder(spark, path).new_version() as version_path:
        blocks_df.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(
            f"{version_path}/blocks", partitionBy="shard", compression="none"
        )
        spark.createDataFrame(
            pa.table({"frequencies": [frequencies.tobytes()]})
        ).write.parquet(f"{version_path}/frequencies")
    release_materialized(uncompressed_df)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode all blocks in parallel and verify their checksums.

    Returns one row per document with `doc_id`, `start` (its offset in the stream), `n_tokens` (including the end id),
    `ids_crc32` (computed over the ids as little-endian 32-bit integers) and, if `with_ids` is true, `ids`.
    """
    version_path = VersionedFolder(spark, path).latest().path
    frequency_bytes = (
        spark.read.schema("frequencies binary")
        .parquet(f"{version_path}/frequencies")
        .first()["frequencies"]
    )
    decode = partial(
        _decompress_blocks,
        spark.sparkContext.broadcast(np.frombuffer(frequency_bytes, "<u4")),
        with_ids,
    )
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{version_path}/blocks")
    return blocks_df.mapInArrow(
        decode, f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    )


def _tokenise_partition(
    broadcast: Broadcast,
    end_id: int,
    id_dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of uncompressed ids. Each sorted partition is one shard, and `start` is still relative to it."""
    encoder, cache = get_worker_state(
        broadcast, _CACHE_BITS, np.dtype((id_dtype, 1 + _MAX_CACHED_IDS))
    )
    start = 0
    for batch in slice_batches(batches, "text", _BLOCK_TEXT_BYTES):
        ids, offsets = _encode_texts(batch["text"], encoder, cache)
        ids = np.insert(ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "start": [start],
                "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                "lengths": [np.diff(offsets) + 1],
                "data": [ids.tobytes()],
                "shard": np.array([TaskContext.get().partitionId()], np.int32),
            }
        )
        start += len(ids)


def _encode_texts(
    texts: pa.Array, encoder: PieceEncoder, cache: PieceTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the per-text offsets. Pre-tokens are only encoded on a cache miss."""
    pretokens = encoder.cut(texts)
    entries, cache_misses = cache.get(pack_piece_keys(pretokens.pieces))
    new_pieces, inverse_indices = pretokens.distinct(cache_misses)
    new_ids, new_counts = encoder.encode(new_pieces)
    new_starts = sizes_to_offsets(new_counts)[:-1]

    cacheable = np.flatnonzero(new_counts <= _MAX_CACHED_IDS)
    new_entries = np.zeros((len(cacheable), 1 + _MAX_CACHED_IDS), entries.dtype)
    sizes = new_counts[cacheable]
    new_entries[:, 0] = sizes
    new_entries[group_indices(sizes), concat_ranges(1, sizes)] = new_ids[
        concat_ranges(new_starts[cacheable], sizes)
    ]
    cache.put(pack_piece_keys(new_pieces)[cacheable], new_entries)

    counts = entries[:, 0].astype(np.int64)
    starts = np.arange(1, entries.size, 1 + _MAX_CACHED_IDS)
    counts[cache_misses], starts[cache_misses] = (
        new_counts[inverse_indices],
        entries.size + new_starts[inverse_indices],
    )
    id_buffer = np.concatenate([entries.ravel(), new_ids.astype(entries.dtype)])
    return (
        id_buffer.take(concat_ranges(starts, counts)),
        sizes_to_offsets(counts)[pretokens.offsets],
    )


def _count_ids(
    uncompressed_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. At most `vocab_size` rows are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for data in batch["data"]:
                counts += np.bincount(
                    np.frombuffer(data.as_buffer(), id_dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = uncompressed_df.select("data").mapInArrow(
        count_partition, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compute_shard_offsets(uncompressed_df: DataFrame) -> dict[int, int]:
    """Return each shard's start offset in the stream. At most one row per shuffle partition is collected."""
    block_size = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    shard_sizes = dict(
        sorted(uncompressed_df.groupBy("shard").agg(F.sum(block_size)).collect())
    )
    return dict(zip(shard_sizes, sizes_to_offsets(list(shard_sizes.values())).tolist()))


def _compress_blocks(
    broadcast: Broadcast, id_dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequencies, shard_offsets = broadcast.value
    codec = RansCodec(frequencies)
    for block in _iter_single_rows(batches):
        start = shard_offsets[block["shard"][0].as_py()] + block["start"][0].as_py()
        data = codec.encode(np.frombuffer(block["data"][0].as_buffer(), id_dtype))
        yield pa.record_batch(
            {name: block[name] for name in block.column_names}
            | {"start": [start], "data": [data]}
        )


def _decompress_blocks(
    frequencies: Broadcast, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies.value)
    for block in _iter_single_rows(batches):
        ids, lengths = (
            codec.decode(block["data"][0].as_py()),
            block["lengths"].flatten().to_numpy(),
        )
        offsets = sizes_to_offsets(lengths)
        columns = {
            "doc_id": block["doc_ids"].flatten(),
            "start": block["start"][0].as_py() + offsets[:-1],
            "n_tokens": lengths,
            "ids_crc32": [
                ids_crc32(token_ids) for token_ids in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = to_list_array(ids.view(np.int32), offsets)
        yield pa.record_batch(columns)


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )
