"""Tests that incrementally maintained tables match a full rebuild after failures, reruns and changes in any order."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import NOON, INACTIVE_TEAMS
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_match,
    stopping_at_commit,
)
from touchline.operators.features import build_training_rows
from touchline.operators.history import valid_matches
from touchline.operators.recipe import Recipe
from touchline.operators.snapshot import build_snapshot
from touchline.plans.corrections import upsert_snapshot
from touchline.plans.serving import load_snapshot, save_snapshot
from touchline.sources.tables import read_tables


@pytest.fixture
def inputs(spark, odd_data):
    return read_tables(
        spark, odd_data, "match_results", "result_updates", "goalscorers"
    )


def assert_equals_rebuild(store, history_df, goals_df, recipe=Recipe()):
    matches_df = valid_matches(history_df)
    assert_same_rows(store.history().drop("last_update_id"), history_df)
    assert_same_rows(
        store.rows(),
        build_training_rows(matches_df, goals_df, recipe).select(store.rows().columns),
    )
    assert_same_rows(store.snapshot(), build_snapshot(matches_df, goals_df, recipe))


def test_snapshot_upsert_is_atomic_and_skips_unaffected_pools(
    spark, inputs, output_dir
):
    results_df, updates_df, goals_df = inputs
    sentinel_elo = F.when(F.col("team").isin(INACTIVE_TEAMS), -1.0).otherwise(
        F.col("elo")
    )
    original_df = save_snapshot(
        build_snapshot(valid_matches(results_df), goals_df).withColumn(
            "elo", sentinel_elo
        ),
        output_dir,
    )
    with stopping_at_commit("-upsert-of-"):
        upsert_snapshot(results_df, updates_df, goals_df, output_dir)
    assert_same_rows(load_snapshot(spark, output_dir), original_df)

    change_kinds = dict(
        upsert_snapshot(results_df, updates_df, goals_df, output_dir)
        .select("team", "change_kind")
        .collect()
    )
    assert [change_kinds[team] for team in ("Newcomer", "Withdrawn A", "Hub")] == [
        "added",
        "removed",
        "changed",
    ]
    assert {
        row.team
        for row in load_snapshot(spark, output_dir).filter("elo = -1").collect()
    } == set(INACTIVE_TEAMS)


def test_snapshot_upsert_removes_teams_from_superseded_update(spark, output_dir):
    results_df = make_input_df(
        spark, "match_results", [make_match(1, "2020-01-01", "A", "B")]
    )
    goals_df = make_input_df(spark, "goalscorers", [])
    updates = [
        (update_id, NOON, 2, False, *make_match(2, "2021-01-01", *teams)[1:])
        for update_id, teams in enumerate(["CD", "EF"])
    ]
    save_snapshot(build_snapshot(results_df, goals_df), output_dir)
    for received_updates in (updates[:1], updates):
        upsert_snapshot(
            results_df,
            make_input_df(spark, "result_updates", received_updates),
            goals_df,
            output_dir,
        )
    assert {row.team for row in load_snapshot(spark, output_dir).collect()} == set(
        "ABEF"
    )
