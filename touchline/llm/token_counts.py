"""Map-side token counting with a two-tier lookup of the number of tokens per pre-token.

The first tier is a compact table of the most frequent pre-tokens, broadcast once. The second is a cache in each
Python worker, filled by the tokenizer on a miss. Neither affects the counts; they only reduce how often the
tokenizer has to run.

The frequent pre-tokens are found in one pass over all texts, without shuffling by pre-token: each task keeps a local
top-k list, and only these lists (one bounded row per task) are merged.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    slice_batches,
    slice_texts,
)
from touchline.llm.corpus import select_id_and_text, tree_reduce
from touchline.llm.pretokens import (
    KEY_BYTES,
    PieceEncoder,
    PieceTable,
    pack_piece_keys,
    read_tokenizer,
    get_worker_state,
)

# Regardless of corpus size, the broadcast table takes 4.5 MB (17 bytes per slot) and each worker's cache 71 MB.
_TABLE_BITS = 18
_CACHE_BITS = 22
_COUNT_BATCH_BYTES = 4 * 2**20
_PIECE_COUNT_SCHEMA = pa.schema({"piece": pa.binary(), "uses": pa.int64()})


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, limit: int = 1024, table_size: int = 2**16
) -> DataFrame:
    """Count the tokens in each text exactly as the tokenizer would, without adding special tokens.

    Returns one row per input row with `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit`, which is true when
    `n_tokens` exceeds `limit`. The broadcast table holds the `table_size` most frequent pre-tokens; this only affects
    performance.

    Null and empty texts have zero bytes and zero tokens, and long texts are never truncated. Null and duplicate ids
    are passed through. Empty input gives an empty result. Other columns are ignored.
    """
    texts = select_id_and_text(docs_df)
    n_bytes = F.octet_length("text").cast("long")
    n_tokens = make_token_counter(texts, tokenizer_path, table_size)("text")
    counts_df = texts.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def make_token_counter(
    texts: DataFrame, tokenizer_path: str, table_size: int = 2**16
) -> Callable[[Column | str], Column]:
    """Return a UDF that counts the tokens in a non-null text. A `table_size` of 0 skips the scan of `texts`."""
    if not 0 <= table_size <= 2**_TABLE_BITS:
        raise ValueError(
            f"the table holds 0 to {2**_TABLE_BITS} pre-tokens, not {table_size}"
        )
    tokenizer_definition = read_tokenizer(tokenizer_path)
    table = PieceTable.empty(_TABLE_BITS, np.uint8)
    if table_size:
        frequent_pieces = find_frequent_pieces(texts, tokenizer_definition, table_size)[
            "piece"
        ].combine_chunks()
        table.put(
            pack_piece_keys(frequent_pieces),
            PieceEncoder(tokenizer_definition).encode(frequent_pieces)[1],
        )
    broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition, "table": (table.keys, table.values)}
    )

    @F.arrow_udf("long")
    def token_count(values: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0, np.int64),
                    *map(partial(_count_batch_tokens, broadcast), slice_texts(values)),
                ]
            )
        )

    # Mark the UDF as nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return token_count.asNondeterministic()


def find_frequent_pieces(
    texts: DataFrame, tokenizer_definition: str, size: int
) -> pa.Table:
    """Return up to `size` of the most frequent short pre-tokens as `piece` and `uses`, in descending order of count.

    Counts are exact for pieces that were never evicted from a top-k list, and underestimated for the rest.
    """

    def merge_top_k(*count_tables: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables(count_tables)
            .group_by("piece", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return (
            totals.rename_columns(_PIECE_COUNT_SCHEMA.names)
            .sort_by([("uses", "descending")])
            .slice(0, size)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_state(broadcast, 0, np.uint8)[0]
        top_k = _PIECE_COUNT_SCHEMA.empty_table()
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            counts = pa.table(
                pc.value_counts(encoder.cut(batch["text"]).pieces).flatten(),
                schema=_PIECE_COUNT_SCHEMA,
            )
            top_k = merge_top_k(
                top_k,
                counts.filter(
                    pc.less_equal(pc.binary_length(counts["piece"]), KEY_BYTES)
                ),
            )
        yield from _pack_piece_counts(top_k).to_batches()

    broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )
    num_partitions = texts.select("text").rdd.getNumPartitions()
    top_k_df = texts.select("text").mapInArrow(
        count_partition, "leaders array<struct<piece: binary, uses: long>>"
    )
    return _unpack_piece_counts(
        tree_reduce(
            top_k_df,
            num_partitions,
            lambda rows: _pack_piece_counts(merge_top_k(_unpack_piece_counts(rows))),
        )
    )


def _pack_piece_counts(counts: pa.Table) -> pa.Table:
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in counts.columns],
        _PIECE_COUNT_SCHEMA.names,
    )
    return pa.table({"leaders": to_list_array(entries, [0, len(counts)])})


def _unpack_piece_counts(rows: pa.Table) -> pa.Table:
    return pa.table(
        rows["leaders"].combine_chunks().flatten().flatten(), schema=_PIECE_COUNT_SCHEMA
    )


def _count_batch_tokens(broadcast: Broadcast, texts: pa.Array) -> np.ndarray:
    encoder, cache = get_worker_state(broadcast, _CACHE_BITS, np.uint8)
    pretokens = encoder.cut(texts)
    keys = pack_piece_keys(pretokens.pieces)
    lengths, table_misses = PieceTable(*broadcast.value["table"]).get(keys)
    lengths = lengths.astype(np.int64)
    lengths[table_misses], cache_misses = cache.get(keys[table_misses])
    new_pieces, inverse_indices = pretokens.distinct(table_misses[cache_misses])
    _, new_lengths = encoder.encode(new_pieces)
    cache.put(pack_piece_keys(new_pieces), new_lengths)
    lengths[table_misses[cache_misses]] = new_lengths[inverse_indices]
    return np.diff(sizes_to_offsets(lengths)[pretokens.offsets])
