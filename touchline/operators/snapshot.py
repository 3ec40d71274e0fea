"""The team snapshot: six current features per team, used to predict fixtures without replaying history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.changes import join_old_and_new
from touchline.operators.elo import (
    SERVING_RULES,
    current_ratings,
    final_ratings,
    rate_matches,
)
from touchline.operators.form import (
    FORM_WINDOW,
    current_form,
    get_recent_matches,
    summarise_form,
)
from touchline.operators.groundwork import NO_PRECOMPUTED_TABLES, PrecomputedTables
from touchline.operators.history import TEAM_ORDER, team_series
from touchline.operators.ordered import last_n_per_key, latest_per_key
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.scoring import (
    COLD_START_DEFAULTS,
    SCORING_WINDOW,
    current_scoring,
    last_scoring_days,
    next_match_scoring,
    summarise_scoring,
)
from touchline.schemas import FORM_COLUMNS, SCORING_COLUMNS, SNAPSHOT_COLUMNS
from touchline.sources.scratch import materialize

# Decimal places of the served values.
ELO_DECIMALS = 1
OTHER_DECIMALS = 3


def compute_team_features(
    matches: DataFrame,
    goals: DataFrame,
    recipe: Recipe = DEFAULT_RECIPE,
    pools: DataFrame | None = None,
    daily_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the unrounded rating, form and scoring profile of every team in the valid matches."""
    window = recipe.scoring_window
    if recipe.as_in_training:
        scoring = next_match_scoring(matches, goals, window)
    else:
        scoring = current_scoring(goals, window, daily_totals)
    ratings = current_ratings(matches, recipe.serving_rules, pools=pools)
    return join_team_features(
        ratings, current_form(matches, recipe.form_window), scoring
    )


def join_team_features(
    ratings: DataFrame, form: DataFrame, scoring: DataFrame
) -> DataFrame:
    """Join the features into one row per rated team. Teams without recorded goals get the cold-start defaults."""
    return (
        ratings.select("team", "elo")
        .join(form.select("team", *FORM_COLUMNS), "team", "left")
        .join(scoring.select("team", *SCORING_COLUMNS), "team", "left")
        .fillna(COLD_START_DEFAULTS)
    )


def round_for_serving(values: DataFrame) -> DataFrame:
    """Round the rating to one decimal and the other features to three, using half-even rounding."""
    return values.withColumns(
        {
            name: F.bround(name, ELO_DECIMALS if name == "elo" else OTHER_DECIMALS)
            for name in SNAPSHOT_COLUMNS
        }
    )


def build_snapshot(
    matches: DataFrame,
    goals: DataFrame,
    recipe: Recipe = DEFAULT_RECIPE,
    groundwork: PrecomputedTables = NO_PRECOMPUTED_TABLES,
) -> DataFrame:
    return round_for_serving(
        compute_team_features(
            matches, goals, recipe, groundwork.pools, groundwork.totals
        )
    )


def build_yearly_snapshots(
    matches: DataFrame,
    goals: DataFrame,
    team_years: DataFrame,
    groundwork: PrecomputedTables = NO_PRECOMPUTED_TABLES,
) -> DataFrame:
    """Build a point-in-time snapshot row for each `team` and `year` in `team_years`, using data from before that year.

    The output `team` is a struct of both columns, and teams without an earlier match are omitted. One replay covers
    all years: history is reduced to each team's last rows per year before it is joined to the requested years.
    """
    # No snapshot is needed before the first requested year, so collapse all earlier history into a single period.
    first_period = F.lit(team_years.agg(F.min("year") - 1).first()[0])
    period = F.greatest(F.year("match_date"), first_period)

    def last_n_per_period(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
        return last_n_per_key(
            df.withColumn("period", period), ["team", "period"], order_by, n, "recency"
        )

    def join_prior_periods(df: DataFrame) -> DataFrame:
        prior_rows = df.join(team_years, "team").filter(F.col("period") < F.col("year"))
        return prior_rows.withColumn("team", F.struct("team", "year"))

    # The long first period only needs closing ratings, so its replay tasks do not have to emit match rows.
    in_first_period = F.year("match_date") <= first_period
    pools = groundwork.pools
    opening_ratings = materialize(
        current_ratings(matches.filter(in_first_period), SERVING_RULES, pools=pools)
    )
    rated_matches = rate_matches(
        matches.filter(~in_first_period),
        SERVING_RULES,
        ratings=opening_ratings,
        pools=pools,
    )
    yearly_ratings = final_ratings(
        rated_matches.withColumn("period", period), ["period"]
    )
    closing_ratings = yearly_ratings.unionByName(
        opening_ratings.withColumn("period", first_period)
    )
    ratings = latest_per_key(join_prior_periods(closing_ratings), ["team"], ["period"])
    recent_matches = get_recent_matches(
        join_prior_periods(
            last_n_per_period(team_series(matches), TEAM_ORDER, FORM_WINDOW)
        )
    )
    totals = last_scoring_days(
        join_prior_periods(
            last_n_per_period(
                groundwork.totals_of(goals), ["match_date"], SCORING_WINDOW
            )
        )
    )
    return round_for_serving(
        join_team_features(
            ratings, summarise_form(recent_matches), summarise_scoring(totals)
        )
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots, returning every team in either one with its `change_kind`, new values and `old_elo`."""
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return join_old_and_new(old, new, ["team"]).select(
        "team",
        change_kind.alias("change_kind"),
        "new.*",
        F.col("old.elo").alias("old_elo"),
    )
