"""Test parameter tuning, the serving backtest and knockout odds against reference implementations."""

import math

import pytest
from pyspark.ml.feature import SQLTransformer

from tests.support import assert_same_rows, run_sql
from tests.test_elo import PRE_MATCH, reference_elo_ratings
from touchline.operators.recipe import Recipe
from touchline.operators.snapshot import build_snapshot
from touchline.operators.tournaments import compute_title_odds
from touchline.plans.serving import load_snapshot
from touchline.plans.staleness import backtest_serving
from touchline.plans.tuning import refresh_features, tune_ratings
from touchline.queries.features import TRAINING_TABLE_SQL, tuned_feature_refresh
from touchline.queries.history import read_valid_matches
from touchline.queries.ratings import ELO_PARAMETER_SWEEP_SQL
from touchline.schemas import FEATURES, SNAPSHOT_SCHEMA
from touchline.sources.formats import read_recipe
from touchline.sources.tables import read_table
from touchline.sources.versions import VersionedFolder


def test_tuning_changes_only_rating_features(spark, odd_data, empty_data):
    best_params_sql = f"SELECT k, home_advantage FROM ({ELO_PARAMETER_SWEEP_SQL}) ORDER BY train_error LIMIT 1"
    (best_params,), tuned_df = run_sql(odd_data, best_params_sql)[
        1
    ], tuned_feature_refresh(spark, odd_data)
    assert best_params != (30, 65)
    assert_same_rows(tuned_df.select("k", "home_advantage").distinct(), [best_params])

    unchanged_columns = ["seq", "match_id", "match_date", "result", *FEATURES[3:]]
    baseline_rows = run_sql(
        odd_data, f"SELECT {', '.join(unchanged_columns)} FROM ({TRAINING_TABLE_SQL})"
    )[1]
    assert_same_rows(tuned_df.select(unchanged_columns), baseline_rows)
    expected_ratings = reference_elo_ratings(
        read_valid_matches(spark, odd_data), Recipe(*best_params).training_rules
    )
    assert_same_rows(
        tuned_df.select(PRE_MATCH),
        [
            row
            for row in expected_ratings
            if row[0] in {baseline_row[0] for baseline_row in baseline_rows}
        ],
    )
    assert tune_ratings(spark, empty_data) == Recipe()


def test_overrides_are_applied_and_saved_with_both_outputs(spark, odd_data, output_dir):
    recipe, _ = refresh_features(
        spark,
        odd_data,
        output_dir,
        k=0,
        home_advantage=0,
        initial_rating=7,
        scoring_window=2,
    )
    assert recipe == Recipe(0, 0, 7, 5, 2) and {
        row.elo for row in load_snapshot(spark, output_dir).collect()
    } == {7}
    for output in ("training_table", "snapshot"):
        assert (
            read_recipe(
                spark, VersionedFolder(spark, f"{output_dir}/{output}").latest()
            )
            == recipe
        )


def reference_knockout_probabilities(size, advance_probability):
    """Return each seed's probabilities of reaching and winning the final, evaluating the bracket round by round."""
    slots = [
        {seed: 1.0} if seed <= size else {}
        for seed in range(1, 2 ** math.ceil(math.log2(size)) + 1)
    ]

    def advance_slot(slot, opponents):
        win_probs = {
            a: sum(
                q
                * (
                    advance_probability(a, b)
                    if a < b
                    else 1 - advance_probability(b, a)
                )
                for b, q in opponents.items()
            )
            for a in slot
        }
        return {
            seed: probability * (win_probs[seed] if opponents else 1)
            for seed, probability in slot.items()
        }

    while len(slots) > 1:
        finalists = slots[0] | slots[1]
        pairings = zip(slots[: len(slots) // 2], slots[::-1])
        slots = [
            advance_slot(left, right) | advance_slot(right, left)
            for left, right in pairings
        ]
    return {
        seed: (finalists[seed], probability) for seed, probability in slots[0].items()
    }


def test_title_odds_match_reference_implementation(spark):
    elos = {seed: 2000.0 - 20 * (seed // 2) for seed in range(1, 14)}
    snapshot_df = spark.createDataFrame(
        [(f"T{seed:02d}", elo, *[1.0] * 5) for seed, elo in elos.items()],
        SNAPSHOT_SCHEMA,
    )
    entrant_rows = [
        (str(size), f"T{seed:02d}")
        for size in (2, 3, 8, 13)
        for seed in range(1, size + 1)
    ]
    prediction_sql = "0.45D + elo_diff / 1000 AS p_home_win, 0.2D AS p_draw, 0.3D AS p_away_win, 'draw' AS prediction"
    model = SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__")

    def advance_probability(better_seed, worse_seed):
        scaled_elo_diff = (elos[better_seed] - elos[worse_seed]) / 1000
        return (0.55 + scaled_elo_diff) / (0.95 + scaled_elo_diff)

    expected = [
        (str(size), f"T{seed:02d}", seed, elos[seed], *probabilities)
        for size in (2, 3, 8, 13)
        for seed, probabilities in reference_knockout_probabilities(
            size, advance_probability
        ).items()
    ]
    entrants_df = spark.createDataFrame(entrant_rows, "tournament string, team string")
    assert_same_rows(
        compute_title_odds(entrants_df, snapshot_df, model, tile_teams=4), expected
    )
    assert compute_title_odds(entrants_df.limit(0), snapshot_df, model).collect() == []
