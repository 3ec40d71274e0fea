"""Parallel Elo replay with bounded task sizes.

Each update depends on the ratings produced by earlier matches, so it cannot be expressed as a window function or an
aggregate. Independent groups (rating pools, for example) are replayed in separate tasks. A group that is too large
for one task is split into time slices. If there are few slices, they are replayed sequentially, each exactly once.
Otherwise they are all replayed in parallel from estimated opening ratings. Each iteration then propagates every
team's closing rating to its next slice and replays the slices whose opening ratings changed, until convergence. This
is multiple shooting (Nievergelt, "Parallel methods for integrating ordinary differential equations", 1964).

Every iteration finalises at least the earliest unconverged slice, so the result always converges to that of a
sequential replay. The influence of the starting ratings decays, so convergence is normally much faster: the iteration
count depends on the number of matches a typical team plays, not on the number of slices.
"""

import logging
import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.operators.history import MATCH_ORDER, explode_sides, distinct_teams
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import BLOCK, LAST_BLOCK, Blocks
from touchline.schemas import FIXTURE_AND_SCORE_COLUMNS
from touchline.settings import SHUFFLE_PARTITIONS
from touchline.sources.scratch import release_materialized, materialize

_log = logging.getLogger(__name__)

# Column holding the index of the parameter set that produced a row.
VARIANT = "variant"
RATING_COLUMNS = ("home_elo_pre", "away_elo_pre", "expected_home", "elo_change")
# Column flagging a match as either team's last in its slice.
IS_CLOSING = "_is_closing"

_RATING_STATE_SCHEMA = f"{VARIANT} int, team string, opening double, elo double, memory double, n_matches bigint, last_date date"
# For each period, maps the column with a team's sum of squared errors over played home matches to its count column.
_ERROR_COUNT_COLUMNS = {"train_error": "train_games", "test_error": "test_games"}

# A lead of this many points makes a side ten times as likely to win as to lose.
ELO_SCALE = 400.0

# Opening ratings have converged once they change by at most this many points, close to a replay's rounding error.
_CONVERGENCE_TOLERANCE = 1e-10

# Up to this many slices, only one converges per iteration whatever the estimate, so parallel replay would waste work.
_SMALL_SLICE_COUNT = 32


@dataclass(frozen=True)
class EloRules:
    """Elo update parameters. Goal margin and tournament are ignored, and ratings never decay."""

    k: float = 30.0
    home_advantage: float = 65.0
    initial: float = 1500.0
    unplayed_score: float = 0.5


class Replay:
    """Replays valid matches, keyed by group and split into time slices, under one or more Elo parameter sets.

    The matches are shuffled and sorted once for all parameter sets. Teams start from their `elo` for the `VARIANT`
    in `ratings`, falling back to the initial rating. If `tolerance` is set, the result is approximate: all slices are
    replayed in parallel, and iteration stops once no opening rating would change by more than that many points.
    """

    def __init__(
        self,
        blocks: Blocks,
        param_sets: Sequence[EloRules],
        ratings: DataFrame | None = None,
        tolerance: float | None = None,
    ):
        self._games = blocks
        self._rules = list(param_sets)
        self._ratings = ratings
        self._ladder = list(blocks.keys)
        self._slice = [*blocks.keys, BLOCK]
        self._team = [*blocks.keys, VARIANT, "team"]
        self._agreement, self._few_slices = (
            (_CONVERGENCE_TOLERANCE, _SMALL_SLICE_COUNT)
            if tolerance is None
            else (tolerance, 1)
        )

    def rated_games(self, mark_closing: bool = False) -> DataFrame:
        """Return one row per match and `VARIANT`, with the `RATING_COLUMNS` and optionally `IS_CLOSING`."""
        rated_matches = self._report(self._rated, _get_final_ratings).drop(BLOCK)
        return rated_matches if mark_closing else rated_matches.drop(IS_CLOSING)

    def closing_ratings(self) -> DataFrame:
        """Return the final `elo`, `n_matches` and `last_date` per group, variant and team.

        Replay tasks emit only per-team aggregates, not match rows.
        """
        return (
            self._report(self._standings, lambda states, _: states)
            .groupBy(self._team)
            .agg(
                F.max_by("elo", BLOCK).alias("elo"),
                F.sum("n_matches").alias("n_matches"),
                F.max("last_date").alias("last_date"),
            )
        )

    def squared_errors(self, cutoff: date) -> DataFrame:
        """Return the mean squared error of `expected_home` over played matches, per variant.

        `train_error` covers matches before the cutoff and `test_error` the rest. Replay tasks emit only per-team
        aggregates, not match rows.
        """
        states = self._report(
            partial(self._standings, cutoff=cutoff), lambda states, _: states
        )
        means = (
            F.try_divide(F.sum(error), F.sum(count)).alias(error)
            for error, count in _ERROR_COUNT_COLUMNS.items()
        )
        return states.groupBy(VARIANT).agg(*means)

    def _report(self, replay_fn: Callable, closing_fn: Callable) -> DataFrame:
        """Apply `replay_fn(matches, openings)` to all slices and union the results.

        `closing_fn(result, keys)` must return each team's `elo` at the end of a slice.
        """
        df = self._games.rows
        num_slices = F.col(LAST_BLOCK) + 1
        if not self._games.any_split:
            return replay_fn(df.drop(LAST_BLOCK), self._first_guess(df))

        # Partition on disk by replay strategy and slice number, so each step reads only the slices it replays.
        strategy = (
            F.when(num_slices == 1, "whole")
            .when(num_slices <= self._few_slices, "in_turn")
            .otherwise("at_once")
        )
        tagged = df.withColumn("_manner", strategy).drop(LAST_BLOCK)
        if self._games.most_blocks > _SMALL_SLICE_COUNT:
            # Without a rebalance, every task would write a file to each of the many partition directories.
            tagged = tagged.hint("rebalance", *self._slice)
        partitioned = materialize(tagged, folders_by=["_manner", BLOCK])
        results = []
        for name, last_block in (
            partitioned.groupBy("_manner").agg(F.max(BLOCK)).collect()
        ):
            matches = partitioned.filter(F.col("_manner") == name).drop("_manner")
            if name == "in_turn":
                results += self._play_in_turn(
                    matches, last_block, replay_fn, closing_fn
                )
            else:
                results.append(
                    replay_fn(
                        matches,
                        (
                            self._first_guess(matches)
                            if name == "whole"
                            else self._settle(matches)
                        ),
                    )
                )
        return reduce(DataFrame.unionByName, results)

    def _first_guess(self, matches: DataFrame) -> DataFrame:
        """Use each team's starting rating as its opening in every slice. Teams with no row get the initial rating."""
        slice_teams = distinct_teams(matches, self._slice)
        if self._ratings is None:
            return slice_teams.withColumns(
                {VARIANT: F.lit(0), "opening": F.lit(0.0)}
            ).limit(0)
        starting_ratings = self._ratings.select(
            "team", VARIANT, F.col("elo").alias("opening")
        )
        return lookup_join(slice_teams, starting_ratings, ["team"], "inner")

    def _play_in_turn(
        self,
        matches: DataFrame,
        last_block: int,
        replay_fn: Callable,
        closing_fn: Callable,
    ) -> list[DataFrame]:
        """Replay the first slice of every group, then the second, and so on, materializing each result."""
        results = []
        latest = materialize(
            self._first_guess(matches).select(*self._team, "opening").distinct()
        )
        for block in range(last_block + 1):
            block_matches = matches.filter(F.col(BLOCK) == block)
            openings = lookup_join(
                distinct_teams(block_matches, self._slice),
                latest,
                [*self._ladder, "team"],
                "inner",
            )
            results.append(
                materialize(replay_fn(block_matches, openings, rules_apart=True))
            )
            if block < last_block:
                updates = closing_fn(results[-1], self._ladder).select(
                    *self._team, F.col("elo").alias("opening")
                )
                previous = latest
                latest = materialize(
                    lookup_join(latest, updates, self._team, "left_anti").union(updates)
                )
                release_materialized(previous)
        release_materialized(latest)
        return results

    def _settle(self, matches: DataFrame) -> DataFrame:
        """Iterate until each team's opening rating in every slice matches its closing rating in the previous one."""
        corrected = materialize(
            self._with_correction(self._standings(matches, self._first_guess(matches)))
        )
        while True:
            openings = corrected.select(
                *self._slice,
                "team",
                VARIANT,
                F.expr("opening + correction").alias("opening"),
            )
            unconverged = (
                corrected.filter(F.abs("correction") > self._agreement)
                .select(self._slice)
                .distinct()
            )
            blocks = unconverged.agg(F.collect_set(BLOCK)).first()[0]
            if not blocks:
                return openings
            _log.info("sweeping %d slices of the longest ladders again", len(blocks))
            pending, previous = materialize(unconverged), corrected
            inputs = (
                lookup_join(df, pending, self._slice, "left_semi")
                for df in (matches.filter(_in_blocks(blocks)), openings)
            )
            unchanged = lookup_join(corrected, pending, self._slice, "left_anti").drop(
                "correction"
            )
            corrected = materialize(
                self._with_correction(unchanged.unionByName(self._standings(*inputs)))
            )
            release_materialized(pending, previous)

    def _rated(
        self, matches: DataFrame, openings: DataFrame, rules_apart: bool = False
    ) -> DataFrame:
        metadata_fields = StructType.fromDDL(f"{VARIANT} int, {IS_CLOSING} boolean")
        fields = [*matches.schema, *metadata_fields, *_double_fields(RATING_COLUMNS)]
        return self._play(
            matches, openings, _ReplaySlice.rated_games, fields, rules_apart
        )

    def _standings(
        self,
        matches: DataFrame,
        openings: DataFrame,
        cutoff: date | None = None,
        rules_apart: bool = False,
    ) -> DataFrame:
        """Replay the slices and return only each team's opening and closing state per slice."""
        matches = matches.select(
            *dict.fromkeys([*self._slice, *FIXTURE_AND_SCORE_COLUMNS])
        )
        fields = [
            *matches.select(self._slice).schema,
            *StructType.fromDDL(_RATING_STATE_SCHEMA),
        ]
        if cutoff:
            fields += _double_fields(
                [name for names in _ERROR_COUNT_COLUMNS.items() for name in names]
            )
        output_fn = partial(_ReplaySlice.standings, keys=self._slice, cutoff=cutoff)
        return self._play(matches, openings, output_fn, fields, rules_apart)

    def _with_correction(self, states: DataFrame) -> DataFrame:
        """Add each opening's `correction`: its gap to the previous closing, plus that closing's predicted change."""
        team_window = Window.partitionBy(*self._team).orderBy(BLOCK)
        lagged = states.withColumns(
            {
                "gap": F.coalesce(
                    F.lag("elo").over(team_window) - F.col("opening"), F.lit(0.0)
                ),
                "carried": F.lag("memory", default=0.0).over(team_window),
            }
        )
        schema = StructType([*states.schema, *_double_fields(["correction"])])
        return lagged.sortWithinPartitions(*self._team, BLOCK).mapInArrow(
            _accumulate_corrections, schema
        )

    def _play(
        self,
        matches: DataFrame,
        openings: DataFrame,
        output_fn: Callable,
        fields: list[StructField],
        rules_apart: bool,
    ) -> DataFrame:
        """Replay each slice in a task, applying `output_fn` once per parameter set. `fields` is the output schema.

        Replaying a single slice would leave the other cores idle, so `rules_apart` distributes the parameter sets
        across several tasks. They all reuse the same shuffle.
        """
        variants = list(enumerate(self._rules))
        num_tasks = (
            min(len(variants), matches.sparkSession.sparkContext.defaultParallelism)
            if rules_apart
            else 1
        )

        def make_replay_udf(task_variants: Sequence[tuple[int, EloRules]]) -> Callable:
            def replay_slice(
                slice_matches: pa.Table, slice_openings: pa.Table
            ) -> pa.Table:
                time_slice = _ReplaySlice(slice_matches, slice_openings)
                return pa.concat_tables(
                    output_fn(time_slice, variant, params)
                    for variant, params in task_variants
                )

            return replay_slice

        if self._games.any_split:
            # Slices are expensive to compute relative to their size, so stop Spark from coalescing small partitions.
            matches = matches.repartition(
                SHUFFLE_PARTITIONS.get(matches.sparkSession), *self._slice
            )
        # The openings share lineage with the matches, so re-alias their columns to avoid ambiguous references.
        grouped_openings = openings.toDF(*openings.columns).groupBy(self._slice)
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        cogrouped = matches.groupBy(self._slice).cogroup(grouped_openings)
        results = (
            cogrouped.applyInArrow(make_replay_udf(variants[task::num_tasks]), schema)
            for task in range(num_tasks)
        )
        return reduce(DataFrame.union, results)


def rating_moves(rated_matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per match and `team`, with its pre-match (`elo_pre`) and post-match (`elo_post`) rating."""

    def side_columns(side: str, _opponent: str) -> dict[str, Column]:
        elo_pre = F.col(f"{side}_elo_pre")
        change = F.col("elo_change")
        return {
            "elo_pre": elo_pre,
            "elo_post": elo_pre + change if side == "home" else elo_pre - change,
        }

    return explode_sides(rated_matches, [*MATCH_ORDER, *keep], side_columns)


def _get_final_ratings(
    rated_matches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    per_team = rating_moves(
        rated_matches.filter(IS_CLOSING), [*group_keys, VARIANT]
    ).groupBy(*group_keys, VARIANT, "team")
    return per_team.agg(F.max_by("elo_post", F.struct(*MATCH_ORDER)).alias("elo"))


def _in_blocks(blocks: Sequence[int]) -> Column:
    return F.expr(f"{BLOCK} IN ({', '.join(map(str, blocks))})")


def _double_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


def _accumulate_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate corrections over each team's slices. `carried` is zero in its first slice, which resets the sum."""
    correction = 0.0
    for batch in batches:
        corrections = []
        for gap, sensitivity in zip(
            batch["gap"].to_pylist(), batch["carried"].to_pylist()
        ):
            correction = gap + sensitivity * correction
            corrections.append(correction)
        yield batch.drop_columns(["gap", "carried"]).append_column(
            "correction", pa.array(corrections, pa.float64())
        )


class _ReplaySlice:
    """One slice's matches, sorted within a task. Teams are integer-encoded so ratings can be stored in a list."""

    def __init__(self, matches: pa.Table, openings: pa.Table):
        self.games = matches.sort_by([(column, "ascending") for column in MATCH_ORDER])
        self.openings = openings
        home_teams = self.games["home_team"]
        away_teams = self.games["away_team"]
        self.teams = pc.unique(pa.chunked_array(home_teams.chunks + away_teams.chunks))
        self.hosts, self.guests = (
            pc.index_in(names, self.teams).to_numpy()
            for names in (home_teams, away_teams)
        )
        home_goals, away_goals = (
            self.games[name].to_numpy().astype(float)
            for name in ("home_score", "away_score")
        )
        self.scores = (np.sign(home_goals - away_goals) + 1) / 2
        self.last_games = np.zeros(len(self.teams), dtype=np.int64)
        for team_ids in (self.hosts, self.guests):
            np.maximum.at(self.last_games, team_ids, np.arange(len(team_ids)))

    def _opening(self, variant: int, params: EloRules) -> np.ndarray:
        opening = np.full(len(self.teams), float(params.initial))
        if self.openings.num_rows:
            overrides = self.openings.filter(pc.equal(self.openings[VARIANT], variant))
            opening[pc.index_in(overrides["team"], self.teams).to_numpy()] = overrides[
                "opening"
            ].to_numpy()
        return opening

    def _play(
        self, opening: np.ndarray, params: EloRules
    ) -> tuple[list[float], dict[str, np.ndarray]]:
        """Apply the Elo updates in order. Return the final team ratings and the `RATING_COLUMNS` of every match."""
        ratings = opening.tolist()
        history = array("d")
        k = float(params.k)
        advantages = np.where(
            self.games["neutral"].to_numpy(), 0.0, float(params.home_advantage)
        )
        scores = np.nan_to_num(self.scores, nan=params.unplayed_score)
        for home_id, away_id, advantage, score in zip(
            *map(memoryview, (self.hosts, self.guests, advantages, scores))
        ):
            home_elo = ratings[home_id]
            away_elo = ratings[away_id]
            expected = 1.0 / (
                1.0 + 10.0 ** ((away_elo - home_elo - advantage) / ELO_SCALE)
            )
            delta = k * (score - expected)
            history.fromlist([home_elo, away_elo, expected, delta])
            ratings[home_id], ratings[away_id] = home_elo + delta, away_elo - delta
        return ratings, dict(
            zip(
                RATING_COLUMNS,
                np.frombuffer(history).reshape(-1, len(RATING_COLUMNS)).T,
            )
        )

    def rated_games(self, variant: int, params: EloRules) -> pa.Table:
        _, history = self._play(self._opening(variant, params), params)
        columns = dict(zip(self.games.column_names, self.games.columns))
        is_closing = np.bincount(self.last_games, minlength=len(self.games)) > 0
        return pa.table(
            columns
            | {
                VARIANT: np.full(len(self.games), variant, np.int32),
                IS_CLOSING: is_closing,
            }
            | history
        )

    def standings(
        self, variant: int, params: EloRules, keys: Sequence[str], cutoff: date | None
    ) -> pa.Table:
        """Return each team's `opening`, closing `elo` and `memory` (the sensitivity of the closing to the opening)."""
        opening = self._opening(variant, params)
        num_teams = len(self.teams)
        closing, history = self._play(opening, params)
        slope = (
            params.k
            * math.log(10)
            / ELO_SCALE
            * history["expected_home"]
            * (1 - history["expected_home"])
        )
        sensitivity = np.ones(num_teams)
        for team_ids in (self.hosts, self.guests):
            np.multiply.at(sensitivity, team_ids, np.clip(1 - slope, 0, 1))
        columns = {
            VARIANT: np.full(num_teams, variant, np.int32),
            "team": self.teams,
            "opening": opening,
            "elo": closing,
            "memory": sensitivity,
            "n_matches": np.bincount(np.concatenate([self.hosts, self.guests])),
            "last_date": self.games["match_date"].take(self.last_games),
        }
        if cutoff:
            columns |= self._errors(history["expected_home"], cutoff)
        return pa.table(
            {key: pa.repeat(self.games[key][0], num_teams) for key in keys} | columns
        )

    def _errors(self, expected: np.ndarray, cutoff: date) -> dict[str, np.ndarray]:
        squared_errors = (self.scores - expected) ** 2
        is_played = ~np.isnan(self.scores)
        is_train = self.games["match_date"].to_numpy() < np.datetime64(cutoff)
        sums = {}
        for (error_col, count_col), mask in zip(
            _ERROR_COUNT_COLUMNS.items(), (is_played & is_train, is_played & ~is_train)
        ):
            sums[error_col] = np.bincount(
                self.hosts, np.where(mask, squared_errors, 0.0), len(self.teams)
            )
            sums[count_col] = np.bincount(self.hosts, mask, len(self.teams))
        return sums
