"""Measure what each filter of a cleaning pipeline removes in every possible order, and attribute removals to filters.

A document's outcome in any order depends only on the set of filters that it fails. Texts are therefore scanned once and
counted per cell, that is, per corpus segment (`part`) and failure bitmask. Each cell is then evaluated for all orders
with higher-order SQL functions, and the cells of a segment are summed element-wise. No Python runs on executors.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.corpus import store, text_or_empty, split_words
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import release_materialized

# A predicate on a non-null text column that is true if the text fails the filter.
Filter = Callable[[Column], Column]

# Caps the permutations sent to every task at 720, and the cells per segment at 64.
MAX_FILTERS = 6

_WEIGHT_COLUMNS = ("documents", "good", "toxic")
_COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)
_STEPS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}>>"


def word_count_below(least: int) -> Filter:
    return lambda text: F.size(split_words(text)) < least


def distinct_words_below(percent: int) -> Filter:
    return lambda text: _multiply_as_long(
        100, F.size(F.array_distinct(split_words(text)))
    ) < _multiply_as_long(percent, F.size(split_words(text)))


def uppercase_above(percent: int) -> Filter:
    return lambda text: _multiply_as_long(
        100, F.regexp_count(text, F.lit("[A-Z]"))
    ) > _multiply_as_long(percent, F.length(text))


def matches_pattern(pattern: str) -> Filter:
    return lambda text: text.rlike(pattern)


def _multiply_as_long(factor: int, count: Column) -> Column:
    return factor * count.cast("long")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter],
    copy_filter: str | None = None,
    part: str = "lang",
    separator: str = "",
) -> DataFrame:
    """Return one row per `part` of the documents, `filter_order` (the names joined by `separator`) and 1-based `step`.

    `copy_filter` names an additional deduplication filter, which fails a document if one with a lower `doc_id` anywhere
    in the table has the same text, by SHA-256. The columns count documents: `kept` after the step; `removed` by it;
    `redundant`, which fail its filter but were removed earlier; `unique_fails`, which fail only its filter; `good_lost`
    and `toxic_lost`, the removed ones with `quality` or `toxic` equal to 1 in `labels`; and `shapley`, the removals by
    the step's `filter` summed over all orders. Dividing that by the number of orders gives the filter's Shapley value:
    its fair share of all removals.

    A null text or part is treated as the empty string, and long texts are evaluated in full. A filter that returns null
    passes. Every row is counted, and rows that tie for the lowest id of a text are all originals; a null id sorts last
    and has no label. If a document has several label rows, any 1 counts. An empty table gives an empty result. Other
    columns are ignored.
    """
    names = _get_filter_names(filters, copy_filter)
    part_col = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    doc_masks = _with_labels(
        _compute_failure_masks(docs, list(filters.values()), part_col), labels
    )
    cells = (
        _aggregate_by_mask(doc_masks)
        if copy_filter is None
        else _aggregate_by_mask_with_duplicates(doc_masks, 1 << len(filters))
    )
    return evaluate_filter_orders(cells, names, separator)


def find_failed_filters(
    docs: DataFrame, filters: Mapping[str, Filter], copy_filter: str | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the names of the filters it `failed`: the row-level detail of `audit_filters`.

    The names are in the order given, with `copy_filter` last. Edge cases are handled as in the audit.
    """
    names, mask = _get_filter_names(filters, copy_filter), F.col("mask")
    doc_masks = _compute_failure_masks(docs, list(filters.values()))
    if copy_filter is not None:
        doc_masks = store(doc_masks)
        doc_masks = lookup_join(
            doc_masks,
            doc_masks.groupBy("digest").agg(F.min("doc_id").alias("original")),
            ["digest"],
        )
        mask += (~F.col("doc_id").eqNullSafe(F.col("original"))).cast("int") * (
            1 << len(filters)
        )
    return doc_masks.select(
        "doc_id",
        F.filter(F.lit(names), lambda _, bit: F.getbit(mask, bit) == 1).alias("failed"),
    )


def rank_filter_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the `cost` and `rank` of each `filter_order` per `part` of an audit, with rank 1 for the cheapest.

    All orders keep the same documents, but a filter only runs on those that reach it. `costs` gives each filter's
    cost per document, defaulting to 1 for unlisted filters. Orders of equal cost share a rank.
    """
    unit_costs = (
        F.when(F.col("filter") == name, float(cost)) for name, cost in costs.items()
    )
    step_cost = (F.col("kept") + F.col("removed")) * F.coalesce(*unit_costs, F.lit(1.0))
    # Sum in sorted order so that floating-point ties stay exact. An order has at most `MAX_FILTERS` steps.
    total_cost = F.aggregate(
        F.sort_array(F.collect_list(step_cost)), F.lit(0.0), lambda acc, x: acc + x
    )
    order_costs = audit.groupBy("part", "filter_order").agg(total_cost.alias("cost"))
    return order_costs.withColumn(
        "rank", F.rank().over(Window.partitionBy("part").orderBy("cost"))
    )


def _get_filter_names(
    filters: Mapping[str, Filter], copy_filter: str | None
) -> list[str]:
    names = [*filters, *([] if copy_filter is None else [copy_filter])]
    if not 1 <= len(set(names)) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters with different names, not {names}"
        )
    return names


def _compute_failure_masks(
    docs: DataFrame, filters: Sequence[Filter], *keep: Column
) -> DataFrame:
    text = text_or_empty()
    failure_bits = (
        predicate(text).eqNullSafe(True).cast("int") * (1 << bit)
        for bit, predicate in enumerate(filters)
    )
    return docs.select(
        "doc_id",
        *keep,
        sum(failure_bits, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def _with_labels(doc_masks: DataFrame, labels: DataFrame) -> DataFrame:
    label_flags = (
        F.max((F.col(label) == 1).cast("int")) for label in ("quality", "toxic")
    )
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*label_flags)
        .toDF("doc_id", "good", "toxic")
    )
    return (
        lookup_join(doc_masks, doc_labels, ["doc_id"])
        .fillna(0, ["good", "toxic"])
        .withColumn("documents", F.lit(1))
    )


def _aggregate_by_mask(doc_masks: DataFrame) -> DataFrame:
    return doc_masks.groupBy("part", "mask").agg(
        *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS)
    )


def _aggregate_by_mask_with_duplicates(
    doc_masks: DataFrame, duplicate_bit: int
) -> DataFrame:
    """Count every row as a duplicate, then correct for the originals, so that no task receives a whole duplicate group.

    Spark applies the rank filter within each task before the shuffle.
    """

    def to_signed_weights(df: DataFrame, signs: Mapping[int, int]) -> DataFrame:
        entries = (
            F.struct(F.lit(bit).alias("bit"), F.lit(sign).alias("sign"))
            for bit, sign in signs.items()
        )
        weights = (
            (F.col("sign") * F.col(name)).alias(name) for name in _WEIGHT_COLUMNS
        )
        return df.select("*", F.inline(F.array(*entries))).select(
            "part", F.expr("mask | bit AS mask"), *weights
        )

    doc_masks = store(doc_masks)
    id_rank = F.rank().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    )
    originals = doc_masks.withColumn("place", id_rank).filter(F.col("place") == 1)
    cells = store(
        _aggregate_by_mask(
            to_signed_weights(doc_masks, {duplicate_bit: 1}).union(
                to_signed_weights(originals, {duplicate_bit: -1, 0: 1})
            )
        )
    )
    release_materialized(doc_masks)
    return cells


def evaluate_filter_orders(
    cells: DataFrame, names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Build the audit from one row of weight columns per `part` and `mask`, where bit i represents `names[i]`."""
    orders = F.from_json(
        F.lit(json.dumps(list(permutations(range(len(names)))))), "array<array<int>>"
    )
    cell_steps = cells.select(
        "part", F.flatten(F.transform(orders, _steps)).alias("steps")
    )
    cells_by_part = cell_steps.groupBy("part").agg(
        F.collect_list("steps").alias("cells")
    )
    summed_steps = F.aggregate(
        F.slice("cells", 2, 2 ** len(names)), F.col("cells")[0], _add_elementwise
    )
    part_totals = cells_by_part.select("part", summed_steps.alias("steps"))

    def sum_removals(bit: int) -> Column:
        removals = F.zip_with(
            "steps",
            F.flatten(orders),
            lambda step, step_bit: step["removed"] * (step_bit == bit).cast("int"),
        )
        return F.aggregate(removals, F.lit(0).cast("long"), lambda acc, x: acc + x)

    with_shapley = part_totals.withColumn(
        "credits", F.array(*map(sum_removals, range(len(names))))
    )
    order = orders[F.expr(f"int(place DIV {len(names)})")]
    step = F.col("place") % len(names)
    ordered_names = F.transform(order, lambda bit: F.lit(list(names))[bit])
    return with_shapley.select(
        "part", "credits", F.posexplode("steps").alias("place", "counts")
    ).select(
        "part",
        F.array_join(ordered_names, separator).alias("filter_order"),
        (step + 1).alias("step"),
        "counts.*",
        F.col("credits")[order[step]].alias("shapley"),
        ordered_names[step].alias("filter"),
    )


def _steps(order: Column) -> Column:
    """Compute a cell's counts at each step of one order. The accumulator tracks the mask of filters applied so far."""
    mask = F.col("mask")

    def apply_filter(acc: Column, bit: Column) -> Column:
        filter_mask = F.call_function("shiftleft", F.lit(1), bit)
        fails = mask.bitwiseAND(filter_mask) != 0
        already_removed = mask.bitwiseAND(acc["applied"]) != 0
        metrics = {
            "kept": (~fails & ~already_removed, "documents"),
            "removed": (fails & ~already_removed, "documents"),
            "redundant": (fails & already_removed, "documents"),
            "unique_fails": (mask == filter_mask, "documents"),
            "good_lost": (fails & ~already_removed, "good"),
            "toxic_lost": (fails & ~already_removed, "toxic"),
        }
        step = F.struct(
            *(
                (condition.cast("long") * F.col(weight)).alias(name)
                for name, (condition, weight) in metrics.items()
            )
        )
        applied = acc["applied"].bitwiseOR(filter_mask)
        steps = F.array_append(acc["steps"], step)
        return F.struct(applied.alias("applied"), steps.alias("steps"))

    initial_state = F.struct(
        F.lit(0).alias("applied"), F.array().cast(_STEPS_TYPE).alias("steps")
    )
    return F.aggregate(order, initial_state, apply_filter)["steps"]


def _add_elementwise(totals: Column, steps: Column) -> Column:
    return F.zip_with(
        totals,
        steps,
        lambda a, b: F.struct(
            *((a[name] + b[name]).alias(name) for name in _COUNT_COLUMNS)
        ),
    )
