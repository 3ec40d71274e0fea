"""Elo ratings (Elo, "The Rating of Chessplayers, Past and Present", 1978) with a home advantage."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.history import MATCH_ORDER
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import (
    BLOCK_POSITION,
    Blocks,
    single_blocks,
    split_into_blocks_by_rank,
    split_into_blocks,
)
from touchline.operators.pools import find_pools, with_pool
from touchline.operators.replay import VARIANT, EloRules, Replay, rating_moves
from touchline.operators.warm_up import ERROR, rate_with_warm_up
from touchline.schemas import SIDES
from touchline.settings import REPLAY_SLICE_ROWS
from touchline.sources.scratch import materialize

# Training features treat a match without a score as a draw; the serving snapshot treats it as a home loss.
TRAINING_RULES = EloRules()
SERVING_RULES = EloRules(unplayed_score=0.0)


def rate_matches(
    matches: DataFrame,
    rules: EloRules = TRAINING_RULES,
    *,
    by: Sequence[str] = (),
    ratings: DataFrame | None = None,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Add pre-match Elo ratings to valid matches, as if they were processed sequentially in chronological order.

    The new columns are `home_elo_pre`, `away_elo_pre`, their `elo_diff`, the home side's `expected_home` score and
    `elo_change`, the points transferred from the away side to the home side. All input columns pass through the
    replay, so select only those needed.

    `by` rates each group independently. `ratings` (`team`, `elo`) resumes from an earlier state. Pass `pools` to
    avoid recomputing them if they are already available.
    """
    ratings = None if ratings is None else ratings.withColumn(VARIANT, F.lit(0))
    return rate_variants(matches, [rules], by=by, ratings=ratings, pools=pools).drop(
        VARIANT
    )


def rate_variants(
    matches: DataFrame,
    rules: Sequence[EloRules],
    *,
    by: Sequence[str] = (),
    ratings: DataFrame | None = None,
    pools: DataFrame | None = None,
    mark_closing: bool = False,
) -> DataFrame:
    """Run `rate_matches` for several parameter sets in one shuffle, indexed by `variant` in the output and `ratings`.

    `mark_closing` adds an `IS_CLOSING` flag, which is true for every team's last match and may be for a few others.
    """
    return _with_elo_diff(
        Replay(_single_block_per_pool(matches, by, pools), rules, ratings).rated_games(
            mark_closing
        )
    )


def rating_errors(
    matches: DataFrame, rules: Sequence[EloRules], cutoff: date
) -> DataFrame:
    """Replay as in `rate_variants`, aggregating within tasks to each `variant`'s `train_error` and `test_error`."""
    return Replay(_single_block_per_pool(matches, (), None), rules).squared_errors(
        cutoff
    )


def current_ratings(
    matches: DataFrame,
    rules: EloRules = TRAINING_RULES,
    *,
    by: Sequence[str] = (),
    pools: DataFrame | None = None,
) -> DataFrame:
    """Return each team's unrounded `elo` after all matches, with its `n_matches` and `last_date`."""
    return (
        Replay(_single_block_per_pool(matches, by, pools), [rules])
        .closing_ratings()
        .drop("pool", VARIANT)
    )


def estimate_ratings(
    matches: DataFrame,
    rules: EloRules = TRAINING_RULES,
    slice_rows: int = 500_000,
    tolerance: float = 1.0,
    warm_up_share: float = 0.5,
) -> DataFrame:
    """Approximate `rate_matches` by rating slices of large pools in parallel, adding an `estimated_error` in points.

    Each pool is split into slices of `slice_rows` matches, and each slice warms up on the last `warm_up_share` of the
    previous one. One pass is enough when teams play often. A pool whose estimated error exceeds `tolerance` is instead
    replayed iteratively, until no team's starting rating would change by more than that. The result depends only on
    the matches and these parameters. A pool's first slice starts from the true ratings, so it is exact.
    """
    if slice_rows < 1 or tolerance <= 0 or not 0 < warm_up_share <= 1:
        raise ValueError(
            "a slice needs a match, the tolerance must be positive, and a warm-up is at most one slice"
        )
    slices = split_into_blocks_by_rank(
        with_pool(matches, find_pools(matches)), ["pool"], MATCH_ORDER, slice_rows
    )
    if not slices.any_split:
        return _with_elo_diff(
            Replay(slices, [rules])
            .rated_games()
            .drop(VARIANT)
            .withColumn(ERROR, F.lit(0.0))
        )
    rated, errors = rate_with_warm_up(
        slices, slice_rows, math.ceil(warm_up_share * slice_rows), rules
    )
    unconverged_pools = materialize(
        errors.filter(F.col(ERROR) > tolerance).select("pool")
    )
    if not unconverged_pools.isEmpty():
        unconverged_slices = replace(
            slices,
            rows=lookup_join(
                slices.rows.drop(BLOCK_POSITION),
                unconverged_pools,
                ["pool"],
                "left_semi",
            ),
        )
        rerated = (
            Replay(unconverged_slices, [rules], tolerance=tolerance)
            .rated_games()
            .drop(VARIANT)
        )
        rated = lookup_join(
            rated, unconverged_pools, ["pool"], "left_anti"
        ).unionByName(rerated.withColumn(ERROR, F.lit(tolerance)))
    return _with_elo_diff(rated)


def _single_block_per_pool(
    matches: DataFrame, by: Sequence[str], pools: DataFrame | None
) -> Blocks:
    pooled_matches = _with_group_pool(matches, by, pools)
    partition_keys = [*by, "pool"]
    slice_rows = REPLAY_SLICE_ROWS.get(matches.sparkSession)
    if (
        matches.count() > slice_rows
        and not pooled_matches.groupBy(partition_keys)
        .count()
        .filter(F.col("count") > slice_rows)
        .isEmpty()
    ):
        return split_into_blocks(
            materialize(pooled_matches),
            partition_keys,
            MATCH_ORDER,
            block_rows=slice_rows,
        )
    return single_blocks(pooled_matches, partition_keys, MATCH_ORDER)


def _with_group_pool(
    matches: DataFrame, by: Sequence[str], pools: DataFrame | None
) -> DataFrame:
    """Add `pool`, computed per `by` group unless `pools` is given. A hash collision only makes two pools share a task."""
    if pools is not None or not by:
        return with_pool(matches, find_pools(matches) if pools is None else pools)
    team_hashes = {f"_{side}": F.xxhash64(*by, f"{side}_team") for side in SIDES}
    pools = connected_components(matches.withColumns(team_hashes), *team_hashes).toDF(
        "_home", "pool"
    )
    return lookup_join(matches.withColumns(team_hashes), pools, ["_home"]).drop(
        *team_hashes
    )


def _with_elo_diff(rated: DataFrame) -> DataFrame:
    return rated.withColumn(
        "elo_diff", F.col("home_elo_pre") - F.col("away_elo_pre")
    ).drop("pool")


def final_ratings(
    rated: DataFrame, by: Sequence[str] = (), closing: Column | None = None
) -> DataFrame:
    """Return each team's unrounded `elo` after its last rated match in each group, with `n_matches` and `last_date`.

    Finding the last match requires a sort. Pass a `closing` predicate that is true for every team's last match to sort
    only those rows.
    """
    keys = [*by, "team"]
    latest_elo = F.max_by("elo_post", F.struct(*MATCH_ORDER)).alias("elo")
    match_stats = F.count("*").alias("n_matches"), F.max("match_date").alias(
        "last_date"
    )
    per_team = rating_moves(rated, by).groupBy(keys)
    if closing is None:
        return per_team.agg(latest_elo, *match_stats)
    return lookup_join(
        rating_moves(rated.filter(closing), by).groupBy(keys).agg(latest_elo),
        per_team.agg(*match_stats),
        keys,
        "inner",
    )
