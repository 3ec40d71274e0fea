import os
import random
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, make_input_df, make_match
from touchline.operators import replay
from touchline.operators.elo import (
    SERVING_RULES,
    current_ratings,
    estimate_ratings,
    final_ratings,
    rate_matches,
    rate_variants,
)
from touchline.operators.rating_views import sweep_elo_params
from touchline.operators.replay import EloRules
from touchline.queries.history import read_valid_matches
from touchline.queries.ratings import approx_elo_ratings, elo_parameter_sweep
from touchline.settings import MIN_BLOCK_ROWS, REPLAY_SLICE_ROWS
from touchline.sources.scratch import materialize

PRE_MATCH = ["seq", "home_elo_pre", "away_elo_pre"]


def reference_elo_ratings(matches_df, params=EloRules()):
    """Compute the expected `PRE_MATCH` rows sequentially on the driver. A team's strength is 10 ** (rating / 400)."""
    rating_deltas, rows = defaultdict(float), []
    for match in sorted(
        matches_df.collect(), key=lambda match: (match.match_date, match.seq)
    ):
        home_elo, away_elo = (
            params.initial + rating_deltas[team]
            for team in (match.home_team, match.away_team)
        )
        rows.append((match.seq, home_elo, away_elo))
        strengths = 10 ** (
            (home_elo + params.home_advantage * (not match.neutral)) / 400
        ), 10 ** (away_elo / 400)
        scores = match.home_score, match.away_score
        actual_score = (
            params.unplayed_score
            if None in scores
            else ((scores[0] > scores[1]) + (scores[0] >= scores[1])) / 2
        )
        residual = actual_score - strengths[0] / sum(strengths)
        rating_deltas[match.home_team] += params.k * residual
        rating_deltas[match.away_team] -= params.k * residual
    return rows


def test_draw_between_new_teams_lowers_home_rating(spark):
    row = rate_matches(
        make_input_df(
            spark, "match_results", [make_match(1, "1872-11-30", "A", "B", 0, 0)]
        )
    ).first()
    assert row.expected_home == pytest.approx(0.5925, abs=1e-4)
    assert row.elo_change == pytest.approx(-2.7740, abs=1e-4)


@pytest.mark.parametrize(
    "rules", [EloRules(k=12, home_advantage=100, initial=1000), SERVING_RULES]
)
def test_ratings_match_reference_implementation(spark, odd_data, rules):
    matches_df = read_valid_matches(spark, odd_data).repartition(5)
    assert_same_rows(
        rate_matches(matches_df, rules).select(PRE_MATCH),
        reference_elo_ratings(matches_df, rules),
    )


def test_few_slices_are_each_read_and_replayed_once_for_all_variants(
    spark, configure, odd_data, monkeypatch
):
    configure({REPLAY_SLICE_ROWS.key: 50})
    matches_df = read_valid_matches(spark, odd_data)
    param_sets = [EloRules(), EloRules(12, 0, 1000, 0.0)]
    original_play = replay.Replay._play
    partitions_read = []

    def spy_play(self, slice_df, *args):
        (partition_dir,) = {
            os.path.dirname(file)
            for (file,) in slice_df.select(F.input_file_name()).collect()
        }
        partitions_read.append(partition_dir)
        assert "PartitionFilters: [isnotnull(_manner" in get_executed_plan(slice_df)
        return original_play(self, slice_df, *args)

    monkeypatch.setattr(replay.Replay, "_play", spy_play)
    rated_df = rate_variants(matches_df, param_sets)
    for variant, params in enumerate(param_sets):
        assert_same_rows(
            rated_df.filter(F.col("variant") == variant).select(PRE_MATCH),
            reference_elo_ratings(matches_df, params),
        )
    assert len(set(partitions_read)) == len(partitions_read) > 3


def test_few_slices_are_materialized_without_extra_shuffle(
    spark, configure, monkeypatch
):
    configure({REPLAY_SLICE_ROWS.key: 30})
    matches_df = make_input_df(
        spark,
        "match_results",
        [make_match(seq, "2020-01-01", "A", "B") for seq in range(50)],
    )
    plans = []

    def spy_materialize(df, folders_by=()):
        if folders_by:
            plans.append(get_executed_plan(df))
        return materialize(df, folders_by=folders_by)

    monkeypatch.setattr(replay, "materialize", spy_materialize)
    assert_same_rows(
        rate_matches(matches_df).select(PRE_MATCH), reference_elo_ratings(matches_df)
    )
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]


def test_parameter_sweep_variants_share_one_shuffle(spark, small_data):
    plan = get_executed_plan(elo_parameter_sweep(spark, small_data))
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and "Generate" not in plan


def test_sliced_parameter_sweep_does_not_materialize_rated_matches(
    spark, configure, odd_data, monkeypatch
):
    matches_df = read_valid_matches(spark, odd_data)
    cutoff = date(2018, 1, 1)
    materialized_cols = set()
    squared_error = (
        F.expr("(sign(double(home_score) - away_score) + 1) / 2")
        - F.col("expected_home")
    ) ** 2
    mse_exprs = (
        F.avg(F.when((F.col("match_date") < cutoff) == before_cutoff, squared_error))
        for before_cutoff in (True, False)
    )
    expected = (
        rate_matches(matches_df, EloRules(20, 65))
        .agg(F.lit(20), F.lit(65), *mse_exprs)
        .collect()
    )

    def spy_materialize(df, **kwargs):
        materialized_cols.update(df.columns)
        return materialize(df, **kwargs)

    configure({REPLAY_SLICE_ROWS.key: 100})
    monkeypatch.setattr(replay, "materialize", spy_materialize)
    assert_same_rows(sweep_elo_params(matches_df, cutoff, [20], [65]), expected)
    assert "elo" in materialized_cols and "expected_home" not in materialized_cols


def test_variants_of_single_slice_run_in_separate_tasks_and_reuse_shuffle(
    spark, configure, monkeypatch
):
    configure({REPLAY_SLICE_ROWS.key: 30})
    matches_df = make_input_df(
        spark,
        "match_results",
        [make_match(seq, "2020-01-01", "A", "B") for seq in range(50)],
    )
    param_sets = [EloRules(), EloRules(12, 0)]
    task_counts = set()

    def spy_materialize(df, **kwargs):
        if "expected_home" in df.columns:
            with_partition_id_df = df.withColumn("task", F.spark_partition_id())
            assert "ReusedExchange" in get_executed_plan(with_partition_id_df)
            task_counts.add(len({row.task for row in with_partition_id_df.collect()}))
        return materialize(df, **kwargs)

    monkeypatch.setattr(replay, "materialize", spy_materialize)
    rated_df = rate_variants(matches_df, param_sets)
    for variant, params in enumerate(param_sets):
        assert_same_rows(
            rated_df.filter(F.col("variant") == variant).select(PRE_MATCH),
            reference_elo_ratings(matches_df, params),
        )
    assert task_counts == {2}


def test_slice_carries_ratings_forward_using_only_last_match_per_team(
    spark, configure, monkeypatch
):
    configure({REPLAY_SLICE_ROWS.key: 200})
    rows = [
        make_match(seq, "2020-01-01", "Hub", f"Guest {seq % 5}", seq % 4, seq % 3)
        for seq in range(400)
    ]
    matches_df = make_input_df(spark, "match_results", rows)
    original_rating_moves = replay.rating_moves
    row_counts = []
    monkeypatch.setattr(
        replay,
        "rating_moves",
        lambda df, keep: row_counts.append(df.count())
        or original_rating_moves(df, keep),
    )
    assert_same_rows(
        rate_matches(matches_df).select(PRE_MATCH), reference_elo_ratings(matches_df)
    )
    assert set(row_counts) == {5}


def test_final_ratings_need_only_last_match_per_team(spark):
    rows = [
        make_match(seq, "2020-01-01", "Hub", f"Guest {seq % 5}", seq % 4, seq % 3)
        for seq in range(100)
    ]
    flagged_df = materialize(
        rate_variants(
            make_input_df(spark, "match_results", rows), [EloRules()], mark_closing=True
        )
    )
    assert flagged_df.filter(replay.IS_CLOSING).count() == 5
    assert_same_rows(
        final_ratings(flagged_df, closing=F.col(replay.IS_CLOSING)),
        final_ratings(flagged_df),
    )


def test_many_slices_converge_to_exact_ratings_in_few_iterations(
    spark, configure, caplog
):
    configure({REPLAY_SLICE_ROWS.key: 20})
    rows = [
        make_match(seq, "2020-01-01", "Hub", f"Guest {seq % 500}", seq % 4, seq % 3)
        for seq in range(2000)
    ]
    matches_df = make_input_df(spark, "match_results", rows)
    with caplog.at_level("INFO", replay.__name__):
        assert_same_rows(
            rate_matches(matches_df).select(PRE_MATCH),
            reference_elo_ratings(matches_df),
        )
    num_iterations = 1 + sum(
        record.name == replay.__name__ for record in caplog.records
    )
    assert 1 < num_iterations <= 12


@pytest.mark.parametrize("slice_rows", [REPLAY_SLICE_ROWS.default, 60])
def test_incremental_update_from_saved_ratings_matches_full_replay(
    spark, configure, odd_data, slice_rows
):
    matches_df = read_valid_matches(spark, odd_data)
    is_new = F.col("match_date") >= "2015-01-01"
    expected = final_ratings(rate_matches(matches_df)).collect()
    configure({REPLAY_SLICE_ROWS.key: slice_rows})
    assert_same_rows(current_ratings(matches_df), expected)
    saved_df = current_ratings(matches_df.filter(~is_new))
    incremental_df = final_ratings(
        rate_matches(matches_df.filter(is_new), ratings=saved_df)
    )
    by_team = saved_df.union(incremental_df).groupBy("team")
    assert_same_rows(
        by_team.agg(
            F.max_by("elo", "last_date"), F.sum("n_matches"), F.max("last_date")
        ),
        expected,
    )
    assert sum(row.elo for row in expected) == pytest.approx(1500 * len(expected))


def test_rating_groups_are_sliced_independently(spark, configure, odd_data):
    configure({REPLAY_SLICE_ROWS.key: 60})
    matches_df = read_valid_matches(spark, odd_data)
    expected = reference_elo_ratings(
        matches_df.filter("neutral")
    ) + reference_elo_ratings(matches_df.filter("NOT neutral"))
    assert_same_rows(
        rate_matches(matches_df, by=["neutral"]).select(PRE_MATCH), expected
    )


def test_estimated_ratings_stay_near_tolerance_and_are_independent_of_partitioning(
    spark, configure, medium_data
):
    matches_df = read_valid_matches(spark, medium_data)
    exact_ratings = {
        seq: ratings for seq, *ratings in reference_elo_ratings(matches_df)
    }

    def collect_estimates(num_files):
        configure(
            {
                "spark.sql.shuffle.partitions": num_files + 1,
                MIN_BLOCK_ROWS.key: 300 * num_files,
            }
        )
        materialized_df = materialize(matches_df.repartition(num_files))
        return sorted(
            estimate_ratings(materialized_df, slice_rows=200)
            .select(PRE_MATCH)
            .collect()
        )

    rows = collect_estimates(num_files=3)
    assert rows == collect_estimates(num_files=4) and [
        row.seq for row in rows
    ] == sorted(exact_ratings)
    errors = [
        abs(actual - expected)
        for seq, *ratings in rows
        for actual, expected in zip(ratings, exact_ratings[seq])
    ]
    assert 1e-6 < max(errors) < 2


def test_frequently_playing_teams_are_rated_in_one_pass_within_estimated_error(
    spark, monkeypatch
):
    monkeypatch.delattr(replay.Replay, "_settle")
    rng = random.Random(3)

    def sample_goals(strength):
        return rng.randint(0, 2 + strength // 3)

    pairings = (rng.sample(range(12), 2) for _ in range(12_000))
    rows = [
        make_match(n, "2020-01-01", f"T{a}", f"T{b}", sample_goals(a), sample_goals(b))
        for n, (a, b) in enumerate(pairings)
    ]
    matches_df = make_input_df(
        spark, "match_results", [*rows, make_match(-1, "2020-01-01", "Short", "Pool")]
    )
    exact_diffs = {
        seq: home - away for seq, home, away in reference_elo_ratings(matches_df)
    }
    errors_by_estimate = defaultdict(list)
    for row in estimate_ratings(matches_df, slice_rows=2000).collect():
        errors_by_estimate[row.estimated_error].append(
            abs(row.elo_diff - exact_diffs.pop(row.seq))
        )
    assert (
        not exact_diffs
        and len(errors_by_estimate[0]) == 2001
        and max(errors_by_estimate.pop(0)) < 1e-9
    )
    assert len(errors_by_estimate) == 5 and all(
        0 < mean(errors) < estimate < 1 and max(errors) < 1
        for estimate, errors in errors_by_estimate.items()
    )


def test_estimated_ratings_are_exact_for_small_pools(spark, odd_data):
    expected = reference_elo_ratings(read_valid_matches(spark, odd_data))
    assert_same_rows(approx_elo_ratings(spark, odd_data).select(PRE_MATCH), expected)
