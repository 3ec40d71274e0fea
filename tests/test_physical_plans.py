"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, make_input_df, make_match
from touchline.operators.joins import KeyFilter, lookup_join
from touchline.operators.profiling import find_duplicate_results
from touchline.queries import features, forecasts, history, requests, serving, studies
from touchline.settings import BROADCAST_BYTES, MIN_BLOCK_ROWS
from touchline.sources.tables import read_table


def test_lookup_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", F.when(F.rand(1) < 0.7, 0).otherwise(F.col("id"))
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_duplicate_rows_are_spread_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    duplicates_df = make_input_df(
        spark,
        "match_results",
        [make_match(seq, "2020-01-01", "A", "B") for seq in range(4000)],
    )
    partition_sizes = [
        row["count"]
        for row in find_duplicate_results(duplicates_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1800


@pytest.mark.parametrize(
    "query",
    [
        forecasts.draw_reliability_curve,
        forecasts.approx_reliability_curves,
        forecasts.isotonic_calibration,
    ],
)
def test_per_model_tables_are_broadcast_only_below_threshold(
    spark, configure, small_data, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "SortMergeJoin" not in get_executed_plan(query(spark, small_data))
    configure({BROADCAST_BYTES.key: 10})
    assert "Broadcast" not in get_executed_plan(query(spark, small_data))


def test_small_key_filter_is_pushed_down_to_scan(spark, small_data):
    results_df = read_table(spark, small_data, "match_results")
    few_keys_df, many_keys_df = (
        KeyFilter(results_df.sort("seq").limit(num_keys), "seq").of(results_df)
        for num_keys in (3, 500)
    )
    assert "PushedFilters: [In(seq" in get_executed_plan(few_keys_df) and (
        few_keys_df.count(),
        many_keys_df.count(),
    ) == (3, 500)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_executed_plan(forecasts.forecast_metrics(spark, small_data))
    assert "PushedFilters: [IsNotNull(" in plan
    assert not re.search(r"\b(city|country|tournament)#", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_data):
    for query in (history.last_matches_per_team, forecasts.scored_forecasts):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_data))
        )


def test_form_and_scoring_features_share_one_window(spark, small_data):
    assert (
        len(
            re.findall(
                r"\bWindow \[",
                get_executed_plan(features.build_features(spark, small_data)),
            )
        )
        == 1
    )


def test_daily_goal_totals_use_single_shuffle(spark, small_data):
    assert (
        get_executed_plan(features.team_day_goals(spark, small_data)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        history.team_match_series,
        features.goalscorer_features,
        serving.team_catalog,
        requests.frequent_matchups,
        studies.tournaments_versus_friendlies,
        forecasts.draw_tradeoff_curve,
        forecasts.model_head_to_head,
        forecasts.isotonic_calibration,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, configure, small_data, query
):
    configure({MIN_BLOCK_ROWS.key: 20})
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_executed_plan(query(spark, small_data)),
    )
