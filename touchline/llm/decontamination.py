"""Detect benchmark items in a corpus, even after their numbers, names and units have been changed.

Items and documents are tokenized in two forms: as templates with typed slots, and verbatim, which still matches when a
copy has lost the capitalization that marks names. Windows of both forms are joined by hash
(`touchline.llm.leak_windows`). Windows that place an item at the same offset in a document form an alignment, which
counts only if its slot mapping is one-to-one: each value of the item is replaced by one value throughout, and no two
values by the same one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import select_id_and_text, store, exclude_ids
from touchline.llm.leak_windows import (
    WindowConfig,
    find_document_windows,
    build_item_forms,
    build_benchmark_windows,
)
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import release_materialized


@dataclass(frozen=True)
class ContaminationRules(WindowConfig):
    """Thresholds for matching documents to benchmark items.

    A document matches an item if it contains at least `least_tokens` of the item's distinctive tokens, or at least the
    fraction `least_share` of them. Tokens of a phrase that many items share are not distinctive. An item with fewer
    distinctive tokens than a window must occur in full, either verbatim or as a template.

    A match counts as contamination unless it is weak (`faint`): shorter than `shortest_leak` tokens, or with fewer than
    `least_words` tokens that are neither numbers nor names. Weak matches can occur by chance, so they are reported but
    do not mark a document as contaminated.
    """

    least_tokens: int = 13
    least_share: float = 0.8
    shortest_leak: int = 5
    least_words: int = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `faint` (whether the match is weak), `matched_tokens`, `coverage` (their
    fraction of the matchable tokens) and `changed_slots` (the number of the item's values that the document replaces).

    Null texts and those without a letter, digit or unit match nothing on either side, and long texts are searched in
    full. Rows that share an id, including null, are treated as one document or item. If either table is empty, so is
    the result. Other columns are ignored.
    """
    forms, matches = _match_benchmark(docs, benchmark, rules)
    changed_fills = F.filter(
        "fills", lambda fill: F.col("values")[fill["slot"].cast("int")] != fill["value"]
    )
    changed_slots = (
        F.size(F.array_distinct(changed_fills["slot"]))
        .cast("long")
        .alias("changed_slots")
    )
    metrics = F.struct(
        (~F.col("faint")).alias("leaks"),
        "coverage",
        "matched_tokens",
        changed_slots,
        "faint",
    )
    item_matches = lookup_join(
        matches, forms.select("form", "item_id", "values"), ["form"], "inner"
    )
    best_matches = item_matches.groupBy("doc_id", "item_id").agg(
        F.max(metrics).alias("best")
    )
    return best_matches.select(
        "doc_id",
        "item_id",
        "best.faint",
        "best.matched_tokens",
        "best.coverage",
        "best.changed_slots",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Summarize `find_contamination` per input row, without expanding a template into the many items it may represent.

    The columns are `doc_id`, `contaminated`, `n_items` (the number of leaked items), the `item_id` and `coverage` of
    the leaked item with the highest coverage, and `n_faint` (the number of weakly matched items). Ties prefer a
    verbatim match, then the lowest id.
    """
    forms, matches = _match_benchmark(docs, benchmark, rules)
    form_stats = forms.groupBy("form", "family", "templated").agg(
        F.count("*").alias("items"), F.min("item_id").alias("id")
    )
    is_leak = ~F.col("faint")

    def count_items(condition: Column) -> Column:
        """Count a family's matching items. Take the larger count, as a template's items include the verbatim matches."""
        form_types = (F.col("templated"), ~F.col("templated"))
        return F.greatest(
            *(
                F.sum(F.when(condition & form_type, F.col("items")).otherwise(0))
                for form_type in form_types
            )
        )

    best_match = F.min(
        F.when(is_leak, F.struct(-F.col("coverage"), "templated", "id", "coverage"))
    ).alias("best")
    by_family = lookup_join(matches, form_stats, ["form"], "inner").groupBy(
        "doc_id", "family"
    )
    by_doc = by_family.agg(
        count_items(is_leak).alias("leaked"),
        count_items(F.lit(True)).alias("matched"),
        best_match,
    ).groupBy("doc_id")
    doc_stats = by_doc.agg(
        F.sum("leaked").alias("n_items"),
        F.expr("sum(matched - leaked)").alias("n_faint"),
        F.min("best").alias("best"),
    )
    flagged = lookup_join(
        select_id_and_text(docs).select("doc_id"), doc_stats, ["doc_id"]
    ).fillna(0, ["n_items", "n_faint"])
    return flagged.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        F.col("best.id").alias("item_id"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "n_faint",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the documents with no matches or only weak matches in `find_contamination`, keeping all their columns."""
    _, matches = _match_benchmark(docs, benchmark, rules)
    return exclude_ids(docs, matches.filter(~F.col("faint")))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the output of `build_item_forms`, and the forms that each `doc_id` matches."""
    forms = build_item_forms(benchmark, rules)
    item_windows = build_benchmark_windows(forms, rules)
    matches = store(
        _align_hits(
            lookup_join(
                find_document_windows(docs, item_windows, rules),
                item_windows,
                ["key"],
                "inner",
            ),
            rules,
        )
    )
    release_materialized(item_windows)
    return forms, matches


def _align_hits(hits: DataFrame, rules: ContaminationRules) -> DataFrame:
    hits = hits.withColumn(
        "fills",
        F.arrays_zip(F.col("slots").alias("slot"), F.col("fills").alias("value")),
    )
    match_keys = ["doc_id", "form", "tokens"]
    aggregates = [_collect_array_union(name) for name in ("covered", "words", "fills")]
    alignments = hits.groupBy(*match_keys, F.col("start") - F.col("position")).agg(
        *aggregates
    )
    overlaps = (
        alignments.filter(_is_one_to_one(F.col("fills")))
        .groupBy(*match_keys)
        .agg(*aggregates)
    )
    matched_tokens = F.size("covered").cast("long")
    coverage = F.size("covered") / F.col("tokens")
    is_weak = (matched_tokens < rules.shortest_leak) | (
        F.size("words") < rules.least_words
    )
    return overlaps.filter(
        (matched_tokens >= rules.least_tokens) | (coverage >= rules.least_share)
    ).select(
        "doc_id",
        "form",
        "fills",
        is_weak.alias("faint"),
        matched_tokens.alias("matched_tokens"),
        coverage.alias("coverage"),
    )


def _collect_array_union(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)


def _is_one_to_one(fills: Column) -> Column:
    num_slots, num_values = (
        F.size(F.array_distinct(fills[field])) for field in ("slot", "value")
    )
    return (num_slots == F.size(fills)) & (num_values == F.size(fills))
