"""Test helpers for building inputs, comparing results and injecting job failures."""

import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.models.classifiers import Boosting, RandomForestLearner
from touchline.models.lineup import Lineup
from touchline.schemas import INPUT_SCHEMAS, MATCH_RESULTS_SCHEMA
from touchline.sources import versions

Match = namedtuple("Match", MATCH_RESULTS_SCHEMA.names)

# Small models for integration tests. Model quality is tested with the default settings.
FAST_MODEL_SUITE = Lineup(
    RandomForestLearner(trees=4, max_depth=3), Boosting(max_iterations=2, max_depth=3)
)


def make_match(
    seq,
    match_date,
    home_team,
    away_team,
    home_score=1,
    away_score=0,
    *,
    neutral=False,
    tournament="Friendly",
):
    match_date = (
        date.fromisoformat(match_date) if isinstance(match_date, str) else match_date
    )
    return Match(
        seq,
        match_date,
        home_team,
        away_team,
        home_score,
        away_score,
        tournament,
        "City",
        "Country",
        neutral,
    )


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples, using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_data_dir(data_dir, tables):
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(data):
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples are equal, ignoring row order and float rounding error."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
        return left == right

    actual, expected = (
        sorted(collect_rows(data), key=sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopping_at_commit(path_substring, *, after=False):
    """Inject a failure when committing a version whose path contains `path_substring`, and expect the block to raise.

    The failure occurs just before the commit, or just after it if `after` is true.
    """
    original_create_marker = versions.create_marker

    def commit_or_fail(spark, path):
        if after or path_substring not in path:
            original_create_marker(spark, path)
        if path_substring in path:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(versions, "create_marker", commit_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def count_jobs(spark, action):
    """Call `action` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
