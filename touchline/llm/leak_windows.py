"""Build the token windows used to look up benchmark items, and find the matching windows in documents.

Every item is tokenised both literally and as a template. Items with the same canonical tokens share one *form* and are
looked up once, so a thousand instances of a generated question cost the same as one. A window that occurs in several
places in the benchmark, such as part of an instruction, is *boilerplate* (the `stock` column): it identifies no item
and is never joined. The remaining tokens determine how a form is matched:

- If it has at least a window's worth of *distinctive* tokens, which lie in no boilerplate window, it is matched by its
  non-boilerplate windows.
- Otherwise, whether it is short or made of boilerplate, it is matched as a single *span* of all its tokens.
- A long run of boilerplate, such as a reading passage shared by many questions, is matched by spans that are attributed
  to its first item.

Each join key therefore has a bounded number of benchmark rows, and the join size grows only with the documents.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import (
    combine_hashes,
    hash_windows,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from touchline.llm.corpus import select_id_and_text, store, text_or_empty
from touchline.llm.templates import (
    LITERAL,
    UNIT,
    Canonicaliser,
    TokenisedTexts,
    shared_canonicaliser,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import top_n_per_key
from touchline.sources.scratch import release_materialized

_FORMS_SCHEMA = """item_id long, templated boolean, form long, family long, shapes array<long>, slots array<long>,
    is_word array<boolean>, values array<long>, windows array<long>"""
_BENCHMARK_WINDOWS_SCHEMA = """form long, item_id long, templated boolean, is_span boolean, hash long, position long, tokens long,
    covered array<long>, words array<long>, slots array<long>, probes array<long>"""
_HITS_SCHEMA = "doc_id long, templated boolean, is_span boolean, hash long, start long, slots array<long>"

# Hash salts that distinguish a span prefix and a full span from a window with the same tokens.
_BEGINNING, _SPAN = np.uint64(1), np.uint64(2)

# The Bloom filter drops most document windows before the join and is capped at 2**28 bits (34 MB). Beyond a million
# benchmark windows it produces more false positives, which the join then rejects.
_BLOOM_BITS = 28
_BLOOM_BITS_PER_WINDOW = 256


@dataclass(frozen=True)
class WindowConfig:
    """Windows have `window` tokens, and are boilerplate if they occur in the benchmark more than `most_sharing` times.

    A run of at least `passage` boilerplate tokens is treated as a shared passage rather than a common phrase.
    """

    window: int = 8
    most_sharing: int = 3
    passage: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window <= self.passage or self.most_sharing < 1:
            raise ValueError(
                "a window needs a token, a passage a window, and most_sharing must be at least 1"
            )


def build_item_forms(benchmark: DataFrame, config: WindowConfig) -> DataFrame:
    """Return a materialized table with the `form` of each item's literal and template tokenisations.

    `family` is the item's template form if it has one, and its literal form otherwise. Slots are numbered by first
    occurrence, and `values` holds the item's value for each slot.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    canonicalise = partial(
        _canonicalise_items,
        shared_canonicaliser(),
        config.window,
        _ddl_to_arrow_schema(_FORMS_SCHEMA),
    )
    return store(items.mapInArrow(canonicalise, _FORMS_SCHEMA))


def build_benchmark_windows(forms: DataFrame, config: WindowConfig) -> DataFrame:
    """Return a materialized table of the windows and spans to search for, with at most `most_sharing` rows per `key`.

    Each row has the token positions that a match counts as `covered`, the subset of those that are `words`, and the
    total number of `tokens` that can be covered.
    """
    item_order = [F.asc_nulls_last("item_id"), F.col("form")]
    distinct_forms = store(top_n_per_key(forms, ["form"], item_order, 1, "place"))
    windows = distinct_forms.select(
        "form", "templated", F.posexplode("windows").alias("position", "hash")
    )
    frequent_hashes = (
        windows.groupBy("templated", "hash")
        .count()
        .where(F.col("count") > config.most_sharing)
    )
    boilerplate_by_form = lookup_join(
        windows, frequent_hashes, ["templated", "hash"], "left_semi"
    ).groupBy("form")
    with_boilerplate = distinct_forms.join(
        boilerplate_by_form.agg(F.collect_list("position").alias("stock")),
        "form",
        "left",
    )
    selected = store(
        _with_join_key(
            with_boilerplate.mapInArrow(
                partial(
                    _select_windows,
                    config,
                    _ddl_to_arrow_schema(_BENCHMARK_WINDOWS_SCHEMA),
                ),
                _BENCHMARK_WINDOWS_SCHEMA,
            )
        )
    )
    spans = top_n_per_key(
        selected.where("is_span"), ["key"], [*item_order, F.col("position")], 1, "place"
    ).drop("place")
    benchmark_windows = store(
        selected.where("NOT is_span").union(spans).drop("item_id")
    )
    release_materialized(distinct_forms, selected)
    return benchmark_windows


def find_document_windows(
    docs: DataFrame, benchmark_windows: DataFrame, config: WindowConfig
) -> DataFrame:
    """Return `doc_id`, `key`, `start` and the slot values (`fills`) for every benchmark window found in the documents.

    The result may include a few Bloom filter false positives.
    """
    span_width = F.when(F.col("is_span"), F.size("covered")).alias("width")
    probes = benchmark_windows.select(F.explode("probes").alias("hash"), span_width)
    num_probes, span_widths = probes.agg(F.count("*"), F.collect_set("width")).first()
    search = partial(
        _search_documents,
        shared_canonicaliser(),
        config.window,
        frozenset(span_widths),
        _build_bloom_filter(probes, num_probes),
    )
    hits = _with_join_key(select_id_and_text(docs).mapInArrow(search, _HITS_SCHEMA))
    return hits.select("doc_id", "key", "start", F.col("slots").alias("fills"))


def _with_join_key(windows: DataFrame) -> DataFrame:
    """Add the join `key`. A span's key encodes which slots are equal, so only one form of a given shape can match."""
    slot_pattern = F.when(
        F.col("is_span"),
        F.transform("slots", lambda slot: F.array_position("slots", slot)),
    )
    return windows.withColumn(
        "key", F.xxhash64("templated", "hash", slot_pattern)
    ).drop("templated", "hash")


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _canonicalise_items(
    canonicaliser: Canonicaliser,
    window: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokenisations, rows = canonicaliser.read(batch["text"]), []
        for item_index, item_id in enumerate(batch["item_id"].to_pylist()):
            literal, template = (
                _build_form(tokenised, item_index, window)
                for tokenised in tokenisations
            )
            # Skip templates made only of numbers and names, which have no wording to match.
            forms = (
                [literal, template]
                if template["templated"] and template["is_word"].any()
                else [literal]
            )
            rows += [
                form | {"item_id": item_id, "family": forms[-1]["form"]}
                for form in forms
                if len(form["shapes"])
            ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_form(tokenised: TokenisedTexts, item_index: int, window: int) -> dict:
    item_slice = slice(*tokenised.offsets[item_index : item_index + 2])
    kinds = tokenised.kinds[item_slice]
    values = tokenised.values[item_slice]
    shapes = TokenisedTexts(kinds, values, np.array([0, len(kinds)])).shapes()
    slot_by_value: dict[int, int] = {}
    slots = np.full(len(kinds), -1)
    slot_values = values[kinds != LITERAL].view(np.int64).tolist()
    slots[kinds != LITERAL] = [
        slot_by_value.setdefault(value, len(slot_by_value)) for value in slot_values
    ]
    return {
        "templated": bool(slot_by_value),
        "form": xxhash.xxh3_64_intdigest(shapes.tobytes() + slots.tobytes()) - 2**63,
        "shapes": shapes.view(np.int64),
        "slots": slots,
        "is_word": (kinds == LITERAL) | (kinds == UNIT),
        "values": list(slot_by_value),
        "windows": hash_windows(shapes, window).view(np.int64),
    }


def _select_windows(
    config: WindowConfig, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            (form,) = batch.slice(index, 1).to_pylist()
            yield pa.RecordBatch.from_pylist(
                list(_generate_form_windows(form, config)), schema
            )


def _generate_form_windows(form: dict, config: WindowConfig) -> Iterator[dict]:
    num_tokens = len(form["shapes"])
    window = config.window
    boilerplate_starts = np.sort(np.array(form["stock"] or [], np.int64))
    all_tokens_mask = np.ones(num_tokens, bool)
    distinctive_mask = np.ones(num_tokens, bool)
    distinctive_mask[boilerplate_starts[:, None] + np.arange(window)] = False
    if distinctive_mask.sum() >= window:
        prefix_sums = sizes_to_offsets(distinctive_mask)
        yield from _build_window_rows(
            form,
            np.flatnonzero(prefix_sums[window:] > prefix_sums[:-window]),
            window,
            distinctive_mask,
            is_span=False,
        )
    else:
        yield from _build_window_rows(
            form, np.zeros(1, np.int64), num_tokens, all_tokens_mask, is_span=True
        )
    last_window_offset = config.passage - window
    starts = boilerplate_starts[: max(len(boilerplate_starts) - last_window_offset, 0)]
    yield from _build_window_rows(
        form,
        starts[boilerplate_starts[last_window_offset:] == starts + last_window_offset],
        config.passage,
        all_tokens_mask,
        is_span=True,
    )


def _build_window_rows(
    form: dict, starts: np.ndarray, width: int, coverage_mask: np.ndarray, is_span: bool
) -> Iterator[dict]:
    if not len(starts):
        return
    shapes = np.array(form["shapes"], np.int64).view(np.uint64)
    num_tokens = int(coverage_mask.sum())
    probes = [hash_windows(shapes, width)[starts]]
    if is_span:
        prefix_hashes = (
            hash_windows(shapes, 2**power)[starts]
            for power in range((width - 1).bit_length())
        )
        probes = [
            mix64(probes[0] + _SPAN),
            *(mix64(hashes + _BEGINNING) for hashes in prefix_hashes),
        ]
    for start, hashes in zip(
        starts.tolist(), np.column_stack(probes).view(np.int64).tolist()
    ):
        covered = (
            start + np.flatnonzero(coverage_mask[start : start + width])
        ).tolist()
        yield form | {
            "is_span": is_span,
            "hash": hashes[0],
            "position": start,
            "tokens": num_tokens,
            "covered": covered,
            "words": [position for position in covered if form["is_word"][position]],
            "slots": [
                slot for slot in form["slots"][start : start + width] if slot >= 0
            ],
            "probes": hashes,
        }


def _search_documents(
    canonicaliser: Canonicaliser,
    window: int,
    span_widths: Collection[int],
    bloom_filter: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        for templated, tokenised in zip(
            (False, True), canonicaliser.read(batch["text"])
        ):
            shapes = tokenised.shapes()
            build_hits = partial(
                _build_hit_batch, batch["doc_id"], tokenised, templated
            )
            hashes = hash_windows(shapes, window)
            starts = _probe_bloom_filter(bloom_filter.value, hashes)
            yield build_hits(window, starts, hashes[starts], is_span=False)
            for span in _extend_spans(shapes, span_widths, bloom_filter.value):
                yield build_hits(*span, is_span=True)


def _extend_spans(
    shapes: np.ndarray, widths: Collection[int], bloom_filter: np.ndarray
) -> Iterator[tuple]:
    """Yield the width, starts and hashes of candidate spans, pruning a start once its prefix fails the Bloom filter."""
    starts = np.arange(len(shapes))
    hashes = np.zeros(len(shapes), np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = combine_hashes(hashes, shapes.take(starts + width - 1, mode="clip"))
        if width in widths:
            keys = mix64(mix64(hashes) + _SPAN)
            candidates = _probe_bloom_filter(bloom_filter, keys)
            yield width, starts[candidates], keys[candidates]
        if width.bit_count() == 1:
            prefix_matches = _probe_bloom_filter(
                bloom_filter, mix64(mix64(hashes) + _BEGINNING)
            )
            starts = starts[prefix_matches]
            hashes = hashes[prefix_matches]
            if not len(starts):
                return


def _build_hit_batch(
    ids: pa.Array,
    tokenised: TokenisedTexts,
    templated: bool,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
    is_span: bool,
) -> pa.RecordBatch:
    """Build a record batch of hits, dropping windows that cross a text boundary."""
    text_indices = np.searchsorted(tokenised.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokenised.offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    slot_positions = np.flatnonzero(tokenised.kinds != LITERAL)
    slot_starts, slot_ends = np.searchsorted(slot_positions, [starts, starts + width])
    slot_values = tokenised.values[
        slot_positions[concat_ranges(slot_starts, slot_ends - slot_starts)]
    ]
    return pa.record_batch(
        {
            "doc_id": ids.take(text_indices),
            "templated": np.full(len(starts), templated),
            "is_span": np.full(len(starts), is_span),
            "hash": hashes[in_bounds].view(np.int64),
            "start": starts - tokenised.offsets[text_indices],
            "slots": to_list_array(
                slot_values.view(np.int64), sizes_to_offsets(slot_ends - slot_starts)
            ),
        }
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> Broadcast:
    """Build and broadcast a Bloom filter with two bits per window, indexed by the two halves of its hash.

    Only the filter's 64-bit words are collected to the driver.
    """
    index_bits = int(
        np.clip((num_windows * _BLOOM_BITS_PER_WINDOW).bit_length(), 6, _BLOOM_BITS)
    )
    hash_halves = windows.select(
        F.explode(F.array("hash", F.shiftright("hash", 32))).alias("half")
    )
    word_index = F.shiftright(F.col("half").bitwiseAND(2**index_bits - 1), 6).alias(
        "word"
    )
    nonzero_words = (
        hash_halves.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(half & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2 ** (index_bits - 6), np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose two bits are both set in the filter."""

    def is_set(hash_half: np.ndarray) -> np.ndarray:
        return (
            bitset.take((hash_half >> 6) & (len(bitset) - 1)) >> (hash_half & 63)
        ) & 1 == 1

    hashes = hashes.view(np.int64)
    first_bit_matches = np.flatnonzero(is_set(hashes))
    return first_bit_matches[is_set(hashes[first_bit_matches] >> 32)]
