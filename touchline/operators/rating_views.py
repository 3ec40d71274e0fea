"""Views of Elo rating history and predictive accuracy."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.measures import outcome_shares
from touchline.functions.outcomes import is_played
from touchline.operators.elo import final_ratings, rating_errors
from touchline.operators.history import distinct_teams, with_result
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import top_n_per_key
from touchline.operators.replay import VARIANT, EloRules
from touchline.schemas import SIDES
from touchline.sources.scratch import materialize


def daily_ratings(rated_matches: DataFrame) -> DataFrame:
    """Return each team's end-of-day rating for every `day` on which it played.

    There is at most one row per team and calendar day, so window partitions over the result stay small.
    """
    return final_ratings(
        rated_matches.withColumn("day", F.col("match_date")), ["day"]
    ).drop("last_date")


def rating_intervals(rated_matches: DataFrame) -> DataFrame:
    """Return each team's ratings as [`valid_from`, `valid_to`) intervals between match days. The last is open-ended."""
    next_day = F.lead("day").over(Window.partitionBy("team").orderBy("day"))
    return daily_ratings(rated_matches).select(
        "team",
        F.col("day").alias("valid_from"),
        next_day.alias("valid_to"),
        "n_matches",
        "elo",
    )


def with_ratings_as_of(
    fixtures: DataFrame, date_col: str, rated_matches: DataFrame
) -> DataFrame:
    """Add each side's latest rating from strictly before the fixture's `date_col`, and the date of that rating.

    The as-of join unions the distinct (team, day) lookup keys with the daily ratings and forward-fills, so it costs
    a sort rather than a per-team cross product of lookups and ratings.
    """
    lookup_keys = distinct_teams(fixtures, [date_col]).select(
        "team", F.col(date_col).alias("day")
    )
    rating = F.struct("elo", F.col("day").alias("rated_on"))
    ratings = daily_ratings(rated_matches).select("team", "day", rating.alias("rating"))
    # Lookup rows have a null rating and sort first within a day, which excludes same-day ratings.
    team_window = Window.partitionBy("team").orderBy("day", F.col("rating").isNotNull())
    last_rating = F.last("rating", ignorenulls=True).over(
        team_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = ratings.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "known", last_rating
    )
    as_of_df = materialize(
        filled.filter(F.col("rating").isNull()).select("team", "day", "known")
    )
    for side in SIDES:
        columns = {
            f"{side}_{name}": F.col(f"known.{name}") for name in ("elo", "rated_on")
        }
        fixtures = (
            lookup_join(fixtures, as_of_df, {f"{side}_team": "team", date_col: "day"})
            .withColumns(columns)
            .drop("known")
        )
    return fixtures


def year_end_rankings(rated_matches: DataFrame, count: int = 10) -> DataFrame:
    """Return the top-rated teams among those that played in each year. Ties at six decimals are broken by name."""
    year_end_ratings = final_ratings(
        rated_matches.withColumn("match_year", F.year("match_date")), ["match_year"]
    )
    ranked = top_n_per_key(
        year_end_ratings,
        ["match_year"],
        [F.round("elo", 6).desc(), F.asc("team")],
        count,
        "place",
    )
    return ranked.select("match_year", "place", "team", "elo", "n_matches")


def outcomes_by_gap(rated_matches: DataFrame, bucket_size: int = 50) -> DataFrame:
    """Compare outcomes of played matches with the Elo expected score, by venue type and rating gap.

    Gaps are rounded to the nearest multiple of `bucket_size`.
    """
    gap = (F.floor(F.col("elo_diff") / bucket_size + 0.5) * bucket_size).cast("int")
    return (
        with_result(rated_matches.filter(is_played()))
        .groupBy("neutral", gap.alias("gap"))
        .agg(
            F.count("*").alias("n_matches"),
            *outcome_shares(),
            F.avg("expected_home").alias("mean_expected"),
        )
    )


def sweep_elo_params(
    matches: DataFrame,
    cutoff: date,
    k_factors: Sequence[int] = (20, 30, 40),
    home_advantages: Sequence[int] = (0, 65, 100),
) -> DataFrame:
    """Return Elo's train and test mean squared error, split at the cutoff, for each K-factor and home advantage.

    The matches are shuffled and sorted once, and each task replays them for every parameter combination.
    """
    param_grid = list(product(k_factors, home_advantages))
    errors = rating_errors(
        matches, [EloRules(*params) for params in param_grid], cutoff
    )
    grid_rows = [(variant, *params) for variant, params in enumerate(param_grid)]
    grid_df = matches.sparkSession.createDataFrame(
        grid_rows, f"{VARIANT} int, k int, home_advantage int"
    )
    return grid_df.join(errors, VARIANT, "left").drop(VARIANT)
