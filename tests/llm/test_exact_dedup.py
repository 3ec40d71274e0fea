from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.support import assert_same_rows
from touchline.llm.exact_dedup import find_exact_duplicates
from touchline.llm.queries import EXACT_COPIES_SQL, exact_copies

ROWS = [
    *edge_case_rows(),
    *(
        (doc_id, "A common text" if doc_id % 2 else "a COMMON text")
        for doc_id in range(300)
    ),
    (400, "École"),
    (401, "école"),
    (402, "ÉCOLE"),
    (403, random_prose("no id", 60)),
]


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("partitions", "salts"), [(1, 1), (7, 3)])
def test_groups_match_brute_force(spark, partitions, salts):
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, ROWS, partitions), salts),
        reference_exact_duplicates(ROWS),
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS, 5),
        salts=2,
        digest=lambda content: F.length(content) % 2,
    )
    assert_same_rows(
        result_df.drop("digest"), [row[:-1] for row in reference_exact_duplicates(ROWS)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        expected = connection.sql(EXACT_COPIES_SQL)
        result_df = exact_copies(spark, medium_data)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
