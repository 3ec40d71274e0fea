"""Point-in-time features for each match, computed only from the data available at the start of its match day.

A row becomes available on the later of its match date and its arrival date, and a match uses only rows available before
its date. Each team gets one timeline of its newly available data and its match days. Only the latest few matches per
available date can ever be in a window, so a timeline's length is bounded by the date range, however often a team plays.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators.elo import final_ratings, rate_matches
from touchline.operators.features import with_matchup_features
from touchline.operators.history import (
    TEAM_ORDER,
    pivot_sides,
    team_series,
    with_match_id,
    with_result,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import last_n_per_key
from touchline.operators.pools import find_pools
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.scoring import (
    COLD_START_DEFAULTS,
    DAILY_TOTAL_COLUMNS,
    TEAM_DAY_KEYS,
    placed_goals,
)
from touchline.schemas import (
    FEATURES,
    FIXTURE_AND_SCORE_COLUMNS,
    FORM_COLUMNS,
    SCORING_COLUMNS,
)
from touchline.sources.scratch import materialize

_KNOWN_MATCH_COLUMNS = (*TEAM_ORDER, "points", "gf", "ga")
_TEAM_FEATURE_COLUMNS = ("elo_pre", *FORM_COLUMNS, *SCORING_COLUMNS)
_DAILY_FEATURES_SCHEMA = "team string, match_date date, " + ", ".join(
    f"{name} double" for name in _TEAM_FEATURE_COLUMNS
)


def available_date() -> Column:
    return F.greatest("match_date", F.col("arrived_at").cast("date")).alias("day")


def build_point_in_time_features(
    matches: DataFrame, goals: DataFrame, recipe: Recipe = DEFAULT_RECIPE
) -> DataFrame:
    """Return `seq`, `match_date`, `result` and the point-in-time features of valid matches.

    Both inputs must be deduplicated and have `arrived_at`. Ratings are updated in the order in which results became
    available. Form and scoring cover the latest available matches, in the order in which they were played, and only
    the available goals. Form is null for a team with no available matches.
    """
    matches = matches.select(*FIXTURE_AND_SCORE_COLUMNS, available_date())
    series = team_series(matches, keep=["day"])
    updates = run_concurrently(
        matches.sparkSession,
        lambda: _ratings_by_available_date(matches, recipe),
        lambda: _matches_by_available_date(series, goals, recipe),
    )
    as_of_dates = series.select(
        "team", F.col("match_date").alias("day"), F.lit(True).alias("is_morning")
    ).distinct()
    timeline = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        updates,
        as_of_dates,
    )
    daily_features = timeline.groupBy("team").applyInArrow(
        lambda team_timeline: _compute_start_of_day_features(recipe, team_timeline),
        _DAILY_FEATURES_SCHEMA,
    )
    side_features = lookup_join(series, daily_features, TEAM_DAY_KEYS)
    match_features = with_matchup_features(
        with_result(matches).join(
            pivot_sides(side_features, _TEAM_FEATURE_COLUMNS), "seq"
        )
    )
    return match_features.select("seq", "match_date", "result", *FEATURES)


def _ratings_by_available_date(matches: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each team's `elo` at the end of every `day` on which one of its results became available."""
    resequenced = with_match_id(matches).withColumns(
        {"match_date": F.col("day"), "seq": F.col("match_id")}
    )
    rated = rate_matches(
        resequenced.drop("match_id"), recipe.training_rules, pools=find_pools(matches)
    )
    return final_ratings(rated, ["day"]).select("team", "day", "elo")


def _matches_by_available_date(
    series: DataFrame, goals: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return the latest matches that became available per team and `day`, with their goal deltas in `reports`."""
    latest_matches = last_n_per_key(
        series, ["team", "day"], TEAM_ORDER, recipe.reach, "recency"
    )
    return materialize(
        lookup_join(
            latest_matches, _aggregate_goal_deltas(goals), TEAM_DAY_KEYS
        ).select("team", "day", *_KNOWN_MATCH_COLUMNS, "reports")
    )


def _aggregate_goal_deltas(goals: DataFrame) -> DataFrame:
    """Collect `reports` per team and match date: the increments to `DAILY_TOTAL_COLUMNS` on each available `day`."""
    per_scorer = placed_goals(goals).groupBy(*TEAM_DAY_KEYS, "scorer", available_date())
    is_first_seen = F.col("day") == F.min("day").over(
        Window.partitionBy(*TEAM_DAY_KEYS, "scorer")
    )
    scorer_counts = per_scorer.agg(
        F.count("*").alias("goals"), F.count_if("penalty").alias("pen_goals")
    )
    scorer_counts = scorer_counts.withColumn(
        "distinct_scorers", (is_first_seen & F.col("scorer").isNotNull()).cast("int")
    )
    deltas = scorer_counts.groupBy(*TEAM_DAY_KEYS, "day").agg(
        *(F.sum(name).alias(name) for name in DAILY_TOTAL_COLUMNS)
    )
    return deltas.groupBy(*TEAM_DAY_KEYS).agg(
        F.collect_list(F.struct("day", *DAILY_TOTAL_COLUMNS)).alias("reports")
    )


def _compute_start_of_day_features(recipe: Recipe, timeline: pa.Table) -> pa.Table:
    """Compute one team's features as of the start of each match day, from the timeline rows with an earlier `day`."""
    as_of_rows = timeline.select(["team", "day"]).filter(timeline["is_morning"])
    ratings = timeline.select(["day", "elo"]).drop_null().sort_by("day")
    matches = timeline.select(["day", *_KNOWN_MATCH_COLUMNS, "reports"]).filter(
        timeline["seq"].is_valid()
    )
    matches = matches.sort_by(
        [(name, "ascending") for name in _KNOWN_MATCH_COLUMNS],
        null_placement="at_start",
    )
    as_of_days = _to_day_ordinals(as_of_rows["day"])
    latest_indices = _latest_known_match_indices(
        _to_day_ordinals(matches["day"]), as_of_days, recipe.reach
    )
    form_indices = latest_indices[: recipe.form_window]
    scoring_indices = latest_indices[: recipe.scoring_window]

    elo = np.append(float(recipe.initial_rating), ratings["elo"].to_numpy())
    features = {
        "elo_pre": elo[np.searchsorted(_to_day_ordinals(ratings["day"]), as_of_days)]
    }
    for name in ("points", "gf", "ga"):
        window_values = np.append(matches[name].to_numpy(), np.nan)[form_indices]
        features[f"form_{name}"] = _safe_divide(
            np.nansum(window_values, axis=0),
            (~np.isnan(window_values)).sum(axis=0),
            np.nan,
        )
    goals, pen_goals, scorers = _sum_known_goal_totals(
        matches["reports"].combine_chunks(), scoring_indices, as_of_days
    )
    features["pen_share"] = _safe_divide(
        pen_goals, goals, COLD_START_DEFAULTS["pen_share"]
    )
    features["scorer_diversity"] = _safe_divide(
        scorers,
        (scoring_indices >= 0).sum(axis=0),
        COLD_START_DEFAULTS["scorer_diversity"],
    )
    return pa.table(
        {"team": as_of_rows["team"], "match_date": as_of_rows["day"]} | features
    )


def _latest_known_match_indices(
    available_days: np.ndarray, as_of_days: np.ndarray, lookback: int
) -> np.ndarray:
    """Return a column per as-of day of the indices of the latest matches available before it, newest first, -1 padded.

    A late-arriving result may belong anywhere in a window, so this computes a running top-k with one cumulative maximum
    per rank: each pass keeps the highest index so far and forwards the rejected or displaced index to the next pass.
    """
    candidates = available_days.argsort(kind="stable")
    indices_by_rank = []
    available_counts = np.searchsorted(available_days[candidates], as_of_days)
    for _ in range(lookback):
        running_max = np.maximum.accumulate(np.append(-1, candidates))
        indices_by_rank.append(running_max[available_counts])
        candidates = np.minimum(candidates, running_max[:-1])
    return np.array(indices_by_rank)


def _sum_known_goal_totals(
    goal_deltas: pa.ListArray, match_indices: np.ndarray, as_of_days: np.ndarray
) -> list[np.ndarray]:
    """Sum `DAILY_TOTAL_COLUMNS` over each as-of day's column of matches, using only deltas available before that day."""
    flat_deltas = goal_deltas.flatten()
    match_indices = match_indices << 32
    composite_keys = (
        goal_deltas.value_parent_indices().to_numpy().astype(np.int64) << 32
    ) + _to_day_ordinals(flat_deltas.field("day"))
    sort_order = composite_keys.argsort()
    start, end = np.searchsorted(
        composite_keys[sort_order], [match_indices, match_indices + as_of_days]
    )
    prefix_sums = (
        np.append(0, flat_deltas.field(name).to_numpy()[sort_order].cumsum())
        for name in DAILY_TOTAL_COLUMNS
    )
    return [(sums[end] - sums[start]).sum(axis=0) for sums in prefix_sums]


def _to_day_ordinals(dates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert dates to order-preserving integers in [0, 2 ** 32)."""
    return dates.cast(pa.int32()).to_numpy().astype(np.int64) + 2**31


def _safe_divide(sums: np.ndarray, counts: np.ndarray, default: float) -> pa.Array:
    """Divide `sums` by `counts` element-wise, using `default` where the count is 0. NaN becomes null."""
    return pa.array(
        np.where(counts > 0, sums / np.maximum(counts, 1), default), from_pandas=True
    )
