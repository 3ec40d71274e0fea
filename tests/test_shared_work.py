"""Tests that jobs building both a model and snapshots compute shared steps once, without changing the results."""

from contextlib import contextmanager
from unittest import mock

from tests.support import (
    FAST_MODEL_SUITE,
    assert_same_rows,
    get_executed_plan,
    make_input_df,
    make_match,
)
from touchline.operators import pools, scoring, snapshot
from touchline.plans.serving import load_snapshot, prepare_serving
from touchline.plans.staleness import backtest_serving
from touchline.plans.training import read_examples
from touchline.queries.serving import team_snapshot
from touchline.settings import REPLAY_SLICE_ROWS


@contextmanager
def expecting_one_search_for_pools_and_one_sum_of_goals():
    with (
        mock.patch.object(
            pools, "connected_components", wraps=pools.connected_components
        ) as components_spy,
        mock.patch.object(
            scoring, "placed_goals", wraps=scoring.placed_goals
        ) as goals_spy,
    ):
        yield
    assert (components_spy.call_count, goals_spy.call_count) == (1, 1)


def test_prepare_serving_computes_pools_and_daily_totals_once(
    spark, small_data, output_dir
):
    with expecting_one_search_for_pools_and_one_sum_of_goals():
        prepare_serving(spark, small_data, output_dir, lineup=FAST_MODEL_SUITE)
    assert_same_rows(load_snapshot(spark, output_dir), team_snapshot(spark, small_data))


def test_backtest_serving_computes_pools_and_daily_totals_once(
    spark, small_data, output_dir
):
    with expecting_one_search_for_pools_and_one_sum_of_goals():
        backtest_serving(spark, small_data, output_dir, lineup=FAST_MODEL_SUITE)


def test_yearly_snapshots_use_only_final_ratings_from_before_first_year(spark):
    history = [
        make_match(1, "2001-05-01", "A", "B"),
        make_match(2, "2017-12-31", "B", "C", None, None),
        make_match(3, "2018-01-01", "C", "D", 0, 2),
        make_match(4, "2018-07-01", "E", "F"),
        make_match(5, "2019-01-01", "D", "B"),
    ]
    matches_df = make_input_df(spark, "match_results", history)
    goals_df = make_input_df(spark, "goalscorers", [])
    team_years_df = spark.createDataFrame(
        [(team, year) for team in "ABCDE" for year in (2018, 2019)],
        "team string, year int",
    )
    with mock.patch.object(
        snapshot, "final_ratings", wraps=snapshot.final_ratings
    ) as final_ratings_spy:
        actual_rows = snapshot.build_yearly_snapshots(
            matches_df, goals_df, team_years_df
        ).collect()
    assert {row.seq for row in final_ratings_spy.call_args.args[0].collect()} == {
        3,
        4,
        5,
    }
    for year in (2018, 2019):
        expected_df = snapshot.build_snapshot(
            matches_df.filter(f"year(match_date) < {year}"), goals_df
        ).filter("team != 'F'")
        assert_same_rows(
            [(key.team, *values) for key, *values in actual_rows if key.year == year],
            expected_df,
        )


def test_window_features_are_materialized_during_long_history_replay(
    spark, configure, odd_data, odd_tables
):
    expected_rows = read_examples(spark, odd_data).collect()
    configure({REPLAY_SLICE_ROWS.key: len(odd_tables["match_results"]) // 3})
    examples_df = read_examples(spark, odd_data)
    assert "Window [" not in get_executed_plan(examples_df)
    assert_same_rows(examples_df, expected_rows)
