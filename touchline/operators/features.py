"""The fifteen pre-match features. Each is built only from matches that come before the one it describes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators.elo import rate_matches
from touchline.operators.form import lagged_form_columns
from touchline.operators.groundwork import NO_PRECOMPUTED_TABLES, PrecomputedTables
from touchline.operators.history import (
    TEAM_ORDER,
    pivot_sides,
    team_series,
    with_match_id,
    with_result,
)
from touchline.operators.ordered import drop_overlap, with_overlap
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.scoring import (
    aggregate_daily_totals,
    rolling_scoring_columns,
    with_daily_totals,
)
from touchline.schemas import (
    FEATURES,
    FIXTURE_AND_SCORE_COLUMNS,
    FORM_COLUMNS,
    SCORING_COLUMNS,
)
from touchline.sources.scratch import materialize

SERIES_COLUMNS = ("team", *TEAM_ORDER, "gf", "ga", "points")


def with_matchup_features(sides: DataFrame) -> DataFrame:
    """Add the features that relate the two sides. Training and serving share this step."""
    return sides.withColumns(
        {
            "elo_diff": F.col("home_elo_pre") - F.col("away_elo_pre"),
            "form_points_diff": F.col("home_form_points") - F.col("away_form_points"),
            "is_neutral": F.col("neutral").cast("int"),
        }
    )


def with_features(
    matches: DataFrame,
    goals: DataFrame,
    recipe: Recipe = DEFAULT_RECIPE,
    groundwork: PrecomputedTables = NO_PRECOMPUTED_TABLES,
    eager: bool = False,
) -> DataFrame:
    """Add the features to valid matches. Form is null at a debut.

    The slices of a long pool are played in turn, which leaves most cores idle. `eager` has those work out form and
    scoring meanwhile, at the cost of storing them.
    """
    rated, sides = run_concurrently(
        matches.sparkSession,
        lambda: rate_matches(matches, recipe.training_rules, pools=groundwork.pools),
        lambda: compute_form_and_scoring(
            team_series(matches), groundwork.totals_of(goals), recipe, eager
        ),
    )
    # Stored sides look far smaller than they are, and must not be broadcast.
    return with_matchup_features(
        rated.join(sides.hint("merge") if eager else sides, "seq")
    )


def compute_form_and_scoring(
    series: DataFrame, totals: DataFrame, recipe: Recipe, eager: bool = False
) -> DataFrame:
    """Per `seq`, both sides' form and scoring profile, which share one shuffle and one sort of the team series."""
    series, in_order = with_overlap(
        series.select(*SERIES_COLUMNS), ["team"], TEAM_ORDER, recipe.reach
    )
    windows = lagged_form_columns(
        in_order, recipe.form_window
    ) | rolling_scoring_columns(in_order, recipe.scoring_window)
    sides = drop_overlap(with_daily_totals(series, totals).withColumns(windows))
    if eager:
        # The two sides of a match are seldom in one task, so pairing them ahead of the shuffle would only fill memory.
        sides = materialize(sides.select("seq", "is_away", *windows)).repartition("seq")
    return pivot_sides(sides, FORM_COLUMNS + SCORING_COLUMNS)


def filter_complete_rows(featured: DataFrame) -> DataFrame:
    """The rows that have every feature, with the features last and in model order."""
    described_by = featured.drop(*FEATURES, "expected_home", "elo_change").columns
    return featured.dropna(subset=list(FEATURES)).select(*described_by, *FEATURES)


def build_training_rows(
    matches: DataFrame, goals: DataFrame, recipe: Recipe = DEFAULT_RECIPE
) -> DataFrame:
    """Labelled, numbered matches with complete features. Debuts drop out last, so they still shape later rows.

    Numbers, ratings and the sides' values are each computed from the few columns they need, and none waits for another.
    A match's text is shuffled once, to join them.
    """
    numbers, rated, sides = run_concurrently(
        matches.sparkSession,
        lambda: with_match_id(matches).select("seq", "match_id"),
        lambda: rate_matches(
            matches.select(*FIXTURE_AND_SCORE_COLUMNS), recipe.training_rules
        ),
        lambda: compute_form_and_scoring(
            team_series(matches), aggregate_daily_totals(goals), recipe
        ),
    )
    ratings = rated.select("seq", "home_elo_pre", "away_elo_pre")
    labelled = with_result(matches.drop("match_id")).join(numbers, "seq")
    return filter_complete_rows(
        with_matchup_features(labelled.join(ratings, "seq").join(sides, "seq"))
    )
