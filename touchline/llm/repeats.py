"""Exact substring deduplication: remove every repeated passage in a corpus by merging Burrows-Wheeler transforms (BWTs).

A single merge over all suffixes cannot be distributed, so the suffixes are first partitioned by content. Texts are
split into segments such that identical windows share an anchor (`touchline.llm.minimizers`). A segment whose anchor
occurs only once cannot contain a repeat, and segments with the same 128-bit digest are deduplicated and shuffled once
with their count. Each task then computes the BWT of its segments, one shard per anchor bucket, and the shards from all
tasks are merged per bucket (`touchline.llm.bwt`).

Identical windows have the same offset from their anchors. The transforms can therefore use symbols of up to eight
bytes, aligned on the anchor, which cuts both the rows and the passes by up to a factor of eight. The result is still
byte-exact: a window consists of whole symbols plus boundary bytes, namely a suffix of the preceding symbol and a prefix
of the following one.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    duplicate_run_mask,
    sizes_to_offsets,
    run_start_mask,
    slice_batches,
    find_true_runs,
)
from touchline.llm.bwt import ShardMerge, compute_shard_bwts
from touchline.llm.corpus import ROW_KEY_DDL, row_key, store, text_or_empty
from touchline.llm.minimizers import Segments, split_into_segments
from touchline.llm.spans import let
from touchline.operators.joins import lookup_join
from touchline.settings import SHUFFLE_PARTITIONS, Setting
from touchline.sources.scratch import release_materialized

# An anchor with more distinct segments than this is skewed, and its segments are repartitioned by individual window.
MAX_SEGMENTS_PER_ANCHOR = Setting("spark.touchline.anchorSegments", 1024)

_ANCHOR_BYTES = 48
_BUCKET_BYTES = 2**20
_SHARDING_BYTES = 2 * 2**20
# The two halves of a segment's digest. A frequent anchor may have billions of segments, so 64 bits would collide.
_SEGMENT_KEY = ["high", "low"]
_OCCURRENCE_SCHEMA = f"{ROW_KEY_DDL}, copies long, start int, stretch int, length int, lead int, anchor long, high long, low long"
# Metadata for each string in a shard. `padding` is the number of bytes needed to align it to symbol boundaries.
_STRING_DTYPE = np.dtype(
    [
        ("high", "<i8"),
        ("low", "<i8"),
        ("length", "<i4"),
        ("head", "<i4"),
        ("padding", "u1"),
        ("has_copies", "?"),
    ]
)


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs at another position in any document.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed byte ranges as `spans` (`start`, `end`)
    and the remaining bytes as `kept`, which may end inside a UTF-8 character. All occurrences are removed, including
    the first, and they may overlap. Matches never cross document boundaries.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are not truncated.
    Duplicate rows count as repeats of each other, and null ids are passed through. Empty input returns an empty result.
    Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one byte, not {window}")
    texts_df = docs.select(
        row_key(),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    repeats_df = _find_repeated_spans(
        texts_df, window, min(_ANCHOR_BYTES, (window + 1) // 2)
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    annotated_df = texts_df.join(repeats_df, "row_key", "left").select(
        F.col("row_key.id").alias("doc_id"), "data", spans
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return annotated_df.mapInArrow(_remove_spans, schema)


def _find_repeated_spans(texts_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Return a materialized DataFrame of `row_key` and the maximal `spans` covered by repeated windows.

    The `copies` column of `texts_df` holds the number of times each text occurs.
    """
    all_occurrences_df = store(
        texts_df.mapInArrow(
            partial(_extract_segment_occurrences, window, gram), _OCCURRENCE_SCHEMA
        )
    )
    anchor_counts_df = all_occurrences_df.groupBy("anchor").agg(
        F.sum("copies").alias("uses")
    )
    occurrences_df = store(
        lookup_join(
            all_occurrences_df,
            anchor_counts_df.filter(F.col("uses") > 1),
            ["anchor"],
            "left_semi",
        )
    )
    release_materialized(all_occurrences_df)

    segments_df = store(
        _deduplicate_segments(occurrences_df, texts_df, can_refine=gram < window)
    )
    total_bytes, has_skew = segments_df.agg(F.sum("length"), F.max("crowded")).first()
    num_buckets = max(
        (total_bytes or 0) // _BUCKET_BYTES,
        2 * SHUFFLE_PARTITIONS.get(texts_df.sparkSession),
    )
    bucketed_df = segments_df.filter(~F.col("crowded")).withColumn(
        "bucket", F.pmod("anchor", F.lit(num_buckets))
    )
    shards_df = bucketed_df.mapInArrow(
        partial(_build_shards, window), "bucket long, transform binary, strings binary"
    )
    matches_df = shards_df.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_shards(bucket, window),
        "high long, low long, start int, end int",
    )
    if has_skew:
        segment_key = F.struct(
            F.col("high").alias("id"), F.col("low").alias("hash")
        ).alias("row_key")
        refined_df = _find_repeated_spans(
            segments_df.filter("crowded").select(segment_key, "data", "copies"),
            window,
            gram=window,
        )
        matches_df = matches_df.union(refined_df.select("row_key.*", F.inline("spans")))

    segment_spans_df = matches_df.select(
        *_SEGMENT_KEY, F.col("start").alias("first"), F.col("end").alias("last")
    )
    span = F.struct(
        F.expr("start + first").alias("start"),
        F.expr("start + stretch + last").alias("end"),
    )
    grouped_by_text = lookup_join(
        occurrences_df, segment_spans_df, _SEGMENT_KEY, "inner"
    ).groupBy("row_key")
    repeats_df = store(
        grouped_by_text.agg(
            let(F.sort_array(F.collect_set(span)), _merge_overlapping_spans).alias(
                "spans"
            )
        )
    )
    release_materialized(occurrences_df, segments_df)
    return repeats_df


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They cover different windows, so sorting by start also sorts them by end."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1)["start"] > span["end"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _extract_segment_occurrences(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, collapsing each run of identical segments in periodic text into a single row.

    `stretch` is the byte offset of the last segment in a run from the first.
    """
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        segments = split_into_segments(data, offsets, window, gram)
        segment_bytes = (
            data[start:end]
            for start, end in zip(memoryview(segments.start), memoryview(segments.end))
        )
        high, low = (
            np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, segment_bytes)), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        run_starts = np.flatnonzero(run_start_mask(segments.text, high, low))
        collapsed = Segments(*(field[run_starts] for field in segments))
        run_lengths = np.diff(run_starts, append=len(high))
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(collapsed.text),
                "copies": batch["copies"].to_numpy()[collapsed.text] * run_lengths,
                "start": (collapsed.start - offsets[collapsed.text]).astype(np.int32),
                "stretch": (
                    segments.start[run_starts + run_lengths - 1] - collapsed.start
                ).astype(np.int32),
                "length": (collapsed.end - collapsed.start).astype(np.int32),
                "lead": collapsed.lead.astype(np.int32),
                "anchor": collapsed.anchor,
                "high": high[run_starts],
                "low": low[run_starts],
            }
        )


def _deduplicate_segments(
    occurrences_df: DataFrame, texts_df: DataFrame, can_refine: bool
) -> DataFrame:
    """Return each distinct segment with `data` from an arbitrary occurrence, flagging skewed anchors as `crowded`."""
    # All `first` aggregates see the rows in the same order. Unlike a struct, numeric columns aggregate without a sort.
    source_columns = (
        F.first(column).alias(column.split(".")[-1])
        for column in ("row_key.id", "row_key.hash", "start")
    )
    distinct_df = occurrences_df.groupBy(*_SEGMENT_KEY, "anchor", "length", "lead").agg(
        F.sum("copies").alias("copies"), *source_columns
    )
    if can_refine:
        skewed_anchors_df = (
            distinct_df.groupBy("anchor")
            .count()
            .filter(
                F.col("count")
                > MAX_SEGMENTS_PER_ANCHOR.get(occurrences_df.sparkSession)
            )
        )
        distinct_df = lookup_join(distinct_df, skewed_anchors_df, ["anchor"])
    is_skewed = F.col("count").isNotNull() if can_refine else F.lit(False)
    segment_struct = F.struct(
        *_SEGMENT_KEY,
        "anchor",
        "start",
        "length",
        "lead",
        "copies",
        is_skewed.alias("crowded"),
    )
    segments_by_text_df = distinct_df.groupBy(
        F.struct("id", "hash").alias("row_key")
    ).agg(F.collect_list(segment_struct).alias("wanted"))

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "data", F.substr(data, segment["start"] + 1, segment["length"])
            ),
        )

    return (
        texts_df.join(segments_by_text_df, "row_key")
        .select(F.inline(let(F.col("data"), extract_segments)))
        .drop("start")
    )


def _symbol_dtype(window: int) -> np.dtype:
    return np.dtype(f"<u{math.gcd(window, 8)}")


def _rows_per_string(strings: np.ndarray, symbol_width: int) -> np.ndarray:
    return (
        -(-(strings["length"].astype(np.int64) + strings["padding"]) // symbol_width)
        + 1
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask that is True inside the given ranges, which must be sorted and disjoint."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _build_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one BWT shard per bucket for each batch of segments."""
    symbol_dtype = _symbol_dtype(window)
    for batch in slice_batches(batches, "data", _SHARDING_BYTES):
        batch = batch.sort_by("bucket")
        strings = np.zeros(len(batch), _STRING_DTYPE)
        for name in (*_SEGMENT_KEY, "length"):
            strings[name] = batch[name]
        strings["padding"] = -batch["lead"].to_numpy() % symbol_dtype.itemsize
        strings["has_copies"] = batch["copies"].to_numpy() > 1

        row_counts = _rows_per_string(strings, symbol_dtype.itemsize)
        row_offsets = sizes_to_offsets(row_counts)
        padded = np.zeros(row_offsets[-1] * symbol_dtype.itemsize, np.uint8)
        starts = row_offsets[:-1] * symbol_dtype.itemsize + strings["padding"]
        padded[_ranges_to_mask(starts, starts + strings["length"], len(padded))] = (
            memoryview(flatten_bytes(batch["data"])[0])
        )
        shard_offsets = np.append(
            np.flatnonzero(run_start_mask(batch["bucket"].to_numpy())), len(batch)
        )
        transforms, strings["head"] = compute_shard_bwts(
            padded.view(symbol_dtype), row_counts, np.diff(shard_offsets)
        )
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(shard_offsets[:-1]),
                "transform": to_binary_array(transforms, row_offsets[shard_offsets]),
                "strings": to_binary_array(strings, shard_offsets),
            }
        )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's shards and return the byte ranges of each segment that are covered by repeated windows."""
    symbol_dtype = _symbol_dtype(window)
    symbol_width = symbol_dtype.itemsize
    depth = window // symbol_dtype.itemsize - 1
    records, offsets = flatten_bytes(shards["strings"])
    strings = np.frombuffer(records, _STRING_DTYPE)
    transforms = np.frombuffer(flatten_bytes(shards["transform"])[0], symbol_dtype)
    merge = ShardMerge(
        transforms,
        strings["head"],
        _rows_per_string(strings, symbol_width),
        np.diff(offsets) // _STRING_DTYPE.itemsize,
    )
    rows, intervals = merge.repeated_intervals(depth, strings["has_copies"])

    string_ids = merge.string[rows]
    positions = merge.position[rows]
    prev_symbols = merge.symbol_at(string_ids, positions - 1)
    next_symbols = merge.symbol_at(string_ids, positions + depth)
    has_copies = strings["has_copies"][string_ids]
    shares_interval = duplicate_run_mask(run_start_mask(intervals))
    # One flag per window, plus a sentinel after each segment so that runs cannot cross into the next segment.
    flag_offsets = sizes_to_offsets(strings["length"] - window + 2)
    is_repeated = np.zeros(flag_offsets[-1], bool)
    first_index = flag_offsets[string_ids]
    sentinel_index = flag_offsets[string_ids + 1] - 1
    aligned_index = (
        first_index + positions * symbol_width - strings["padding"][string_ids]
    )
    for shift in range(symbol_width):
        flag_indices = aligned_index - shift
        in_bounds = (first_index <= flag_indices) & (flag_indices < sentinel_index)
        is_repeated[flag_indices[in_bounds & has_copies]] = True
        candidates = np.flatnonzero(in_bounds & shares_interval)
        next_symbol_mask = symbol_dtype.type(2 ** (8 * (symbol_width - shift)) - 1)
        boundary_bytes = (
            prev_symbols[candidates] & ~next_symbol_mask
            | next_symbols[candidates] & next_symbol_mask
        )
        order = np.lexsort([boundary_bytes, intervals[candidates]])
        is_repeated[
            flag_indices[
                candidates[
                    order[
                        duplicate_run_mask(
                            run_start_mask(intervals[candidates], boundary_bytes[order])
                        )
                    ]
                ]
            ]
        ] = True

    starts, ends = find_true_runs(is_repeated)
    run_string_ids = np.searchsorted(flag_offsets, starts, "right") - 1
    starts, ends = (
        np.array([starts, ends + window - 1]) - flag_offsets[run_string_ids]
    ).astype(np.int32)
    return pa.table(
        {
            **{name: strings[name][run_string_ids] for name in _SEGMENT_KEY},
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        span_counts = pc.list_value_length(batch["spans"]).to_numpy()
        starts, ends = (
            field.to_numpy() + np.repeat(offsets[:-1], span_counts)
            for field in batch["spans"].flatten().flatten()
        )
        remaining_bytes = np.frombuffer(data, np.uint8)[
            ~_ranges_to_mask(starts, ends, len(data))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "kept": to_binary_array(
                    remaining_bytes,
                    offsets
                    - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)],
                ),
            }
        )
