import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from touchline.operators.ordered import (
    BLOCK,
    drop_overlap,
    split_into_blocks,
    with_overlap,
    with_row_number,
    with_running_sum,
    with_binary_search_index,
)
from touchline.settings import MIN_BLOCK_ROWS

ORDER_COLUMNS = ["day", "id"]


def reference_window():
    return Window.partitionBy("key").orderBy(ORDER_COLUMNS)


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame of 6000 rows, half of which share the same key and day."""
    configure({MIN_BLOCK_ROWS.key: 50})
    rng = random.Random(3)
    records = [("hot", 5, n, rng.randrange(9)) for n in range(3000)]
    records += [
        (f"cold {n % 300}", rng.randrange(9), n, rng.randrange(9))
        for n in range(3000, 6000)
    ]
    rng.shuffle(records)
    return spark.createDataFrame(records, "key string, day int, id bigint, value int")


def test_only_hot_key_is_split_and_block_size_is_bounded(rows):
    block_sizes = (
        split_into_blocks(rows, ["key"], ORDER_COLUMNS)
        .rows.groupBy("key", BLOCK)
        .count()
        .collect()
    )
    assert {row.key for row in block_sizes if row[BLOCK] > 0} == {"hot"}
    assert max(row["count"] for row in block_sizes) < 6000 / 16


def test_small_table_is_not_split(rows, configure):
    configure({MIN_BLOCK_ROWS.key: 50_000})
    assert not split_into_blocks(rows, ["key"], ORDER_COLUMNS).any_split


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_native_window(rows, keys):
    expected_df = rows.withColumn(
        "n",
        F.row_number().over(Window.partitionBy(keys).orderBy(ORDER_COLUMNS)) + 2**40,
    )
    assert_same_rows(
        with_row_number(rows, keys, ORDER_COLUMNS, "n", first=2**40 + 1), expected_df
    )


def test_running_sums_match_native_window(rows):
    expected_df = rows.withColumn("total", F.sum("value").over(reference_window()))
    assert_same_rows(
        with_running_sum(rows, ["key"], ORDER_COLUMNS, "total", F.col("value")),
        expected_df,
    )


@pytest.mark.parametrize("reach", [1, 10, 400])
def test_window_frames_span_block_boundaries(rows, reach):
    padded_df, window = with_overlap(rows, ["key"], ORDER_COLUMNS, reach)
    actual_df = drop_overlap(
        padded_df.withColumn("sum", F.sum("value").over(window.rowsBetween(-reach, -1)))
    )
    assert_same_rows(
        actual_df,
        rows.withColumn(
            "sum", F.sum("value").over(reference_window().rowsBetween(-reach, -1))
        ),
    )


def test_scales_to_thousands_of_blocks(spark, configure):
    configure({MIN_BLOCK_ROWS.key: 4, "spark.sql.shuffle.partitions": 2000})
    df = spark.range(40_000).select(
        F.when(F.col("id") >= 0, "hot").alias("key"), F.lit(5).alias("day"), "id"
    )
    assert (
        split_into_blocks(df, ["key"], ORDER_COLUMNS).rows.agg(F.max(BLOCK)).first()[0]
        > 4096
    )

    assert (
        with_row_number(df, [], ORDER_COLUMNS, "n", first=0).filter("n <> id").count()
        == 0
    )
    assert (
        with_row_number(df, ["key"], ORDER_COLUMNS, "n", first=0)
        .filter("n <> id")
        .count()
        == 0
    )
    padded_df, window = with_overlap(df, ["key"], ORDER_COLUMNS, 1)
    lagged_df = drop_overlap(
        padded_df.withColumn("previous", F.lag("id", default=-1).over(window))
    )
    assert lagged_df.filter("previous = id - 1").count() == 40_000


def test_binary_search_index_counts_elements_at_or_below_value(spark):
    sorted_values = [1, 3, 3, 7, 8]
    actual_df = with_binary_search_index(
        spark.range(10),
        "position",
        F.lit(sorted_values),
        F.col("id"),
        len(sorted_values),
    )
    assert_same_rows(
        actual_df,
        [
            (value, sum(element <= value for element in sorted_values))
            for value in range(10)
        ],
    )


def test_deep_binary_search_supports_filters_and_joins(spark):
    indexed_df = with_binary_search_index(
        spark.range(10), "position", F.lit([1, 3]), F.col("id"), longest=2**24
    )
    assert (
        indexed_df.filter("position > 0")
        .join(spark.range(2).toDF("position"), "position")
        .count()
        == 2
    )


def test_with_overlap_rejects_zero_row_window(rows):
    with pytest.raises(ValueError, match="at least one row"):
        with_overlap(rows, ["key"], ORDER_COLUMNS, 0)
