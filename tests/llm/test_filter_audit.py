import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import make_documents_df, edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from touchline.llm import filter_audit
from touchline.llm.filter_audit import (
    audit_filters,
    uppercase_above,
    distinct_words_below,
    find_failed_filters,
    word_count_below,
    matches_pattern,
    rank_filter_orders,
)
from touchline.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions

FILTERS = {
    "A": word_count_below(4),
    "B": distinct_words_below(80),
    "C": uppercase_above(10),
    "D": matches_pattern("#"),
}
LABELS_SCHEMA = "doc_id long, quality long, toxic long"


def reference_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    words = text.encode().split()
    same_text_ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    checks = {
        "A": len(words) < 4,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": "#" in text,
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in checks.items() if failed}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    evaluated_docs = [
        ((*row, None)[2] or "", row[0], reference_failed_filters(row, rows))
        for row in rows
    ]
    report, shapley_totals = [], Counter()
    for part in {doc[0] for doc in evaluated_docs}:
        docs = [doc[1:] for doc in evaluated_docs if doc[0] == part]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failure_sets = [failed for _, failed in docs if name in failed]
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                report.append((part, "".join(order), step, *counts, name))
                shapley_totals[part, name] += len(removed_ids)
    return [(*row[:-1], shapley_totals[row[0], row[-1]], row[-1]) for row in report]


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rng, words = random.Random(4), [
        "ab",
        "cd",
        "ef",
        "gh",
        "ij",
        "klmno",
        "É",
        "P",
        "#",
    ]
    langs = ["en", "de", "", None]
    ids = [None, *range(-7, 750)]
    rows = [
        (n, " ".join(rng.choices(words, k=rng.randint(0, 6))), rng.choice(langs))
        for n in range(500)
    ]
    rows += [
        *((n, "ab cd ef gh", "fr") for n in range(500, 750)),
        (499, "ab cd ef gh", "en"),
        *edge_case_rows(),
    ]
    labels = [
        (rng.choice(ids), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(600)
    ]
    audit_df = audit_filters(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        FILTERS,
        copy_filter="E",
    )
    assert_same_rows(audit_df, reference_audit(rows, labels))


def test_lists_failed_filters_per_document(spark):
    rows = [
        *edge_case_rows(),
        (3, "ab cd ef gh"),
        (2, "ab cd ef gh"),
        (None, "ab cd ef gh"),
        (4, "A A # A"),
        (5, "A A # A"),
    ]
    result_df = find_failed_filters(
        make_documents_df(spark, rows), FILTERS, "E"
    ).select("doc_id", F.array_join("failed", ""))
    assert_same_rows(
        result_df,
        [
            (row[0], "".join(sorted(reference_failed_filters(row, rows))))
            for row in rows
        ],
    )
    assert find_failed_filters(
        make_documents_df(spark, rows[-1:]), FILTERS
    ).first().failed == ["B", "C", "D"]
    assert (
        find_failed_filters(make_documents_df(spark, []), FILTERS, "E").collect() == []
    )


def test_ranks_filter_orders_by_execution_cost(spark):
    rng = random.Random(5)
    filter_costs = {"A": 0.25, "B": 8, "C": 2, "D": 0}
    rows = [
        (
            n,
            " ".join(
                rng.choices(["ab", "cd", "ef", "gh", "P", "#"], k=rng.randint(0, 6))
            ),
        )
        for n in range(200)
    ]
    failure_sets = [reference_failed_filters(row, rows) for row in rows]
    order_costs = Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, name in enumerate(order):
            order_costs[order] += filter_costs.get(name, 1) * sum(
                failed.isdisjoint(order[:step]) for failed in failure_sets
            )
    audit_df = audit_filters(
        make_documents_df(spark, rows),
        spark.createDataFrame([], LABELS_SCHEMA),
        FILTERS,
        copy_filter="E",
    )
    expected = [
        (order, cost, 1 + sum(other < cost for other in order_costs.values()))
        for order, cost in order_costs.items()
    ]
    assert_same_rows(rank_filter_orders(audit_df, filter_costs).drop("part"), expected)
    assert rank_filter_orders(audit_df.limit(0), {}).collect() == []


def test_supports_custom_filters_and_grouping_column(spark):
    docs = make_documents_df(spark, [(1, "a", "en", "web"), (2, "b c", "de", "web")])
    filters = {
        "short": word_count_below(2),
        "unsure": lambda text: F.when(text == "a", True),
    }
    audit_df = audit_filters(
        docs,
        spark.createDataFrame([], LABELS_SCHEMA),
        filters,
        part="source",
        separator=">",
    )
    expected = [
        ("web", order, step, 1, 2 - step, step - 1, 1)
        for order in ("short>unsure", "unsure>short")
        for step in (1, 2)
    ]
    assert_same_rows(
        audit_df.select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "shapley"
        ),
        expected,
    )


def test_empty_input_returns_no_rows_and_duplicate_filter_names_raise(spark):
    docs = make_documents_df(spark, [])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert audit_filters(docs, labels, FILTERS, copy_filter="E").collect() == []
    with pytest.raises(ValueError, match="different names"):
        audit_filters(docs, labels, FILTERS, copy_filter="A")


def test_query_matches_reference_sql_and_prunes_duplicates_before_shuffle(
    spark, medium_data, monkeypatch
):
    original_store, plans = filter_audit.store, []
    monkeypatch.setattr(
        filter_audit,
        "store",
        lambda df: plans.append(get_executed_plan(df)) or original_store(df),
    )
    audit_df = filter_interactions(spark, medium_data)
    assert_matches_sql(audit_df, medium_data, FILTER_INTERACTIONS_SQL)
    assert re.search(r"WindowGroupLimit .* Partial", plans[-1])
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(audit_df)]),
    )
