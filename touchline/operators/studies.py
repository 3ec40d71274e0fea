"""Descriptive statistics for played, labelled matches and recorded goals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.measures import decade, outcome_shares, fraction_where
from touchline.functions.outcomes import DRAW, is_result
from touchline.operators.history import team_series
from touchline.operators.scoring import placed_goals
from touchline.operators.tournaments import FRIENDLY


def _total_goals() -> Column:
    return F.col("home_score").cast("long") + F.col("away_score")


def scoring_by_decade(played_matches: DataFrame) -> DataFrame:
    return played_matches.groupBy(decade(F.col("match_date")).alias("decade")).agg(
        F.count("*").alias("n_matches"),
        F.sum(_total_goals()).alias("goals"),
        F.avg(_total_goals()).alias("goals_per_match"),
        fraction_where(is_result(DRAW)).alias("draw_share"),
    )


def results_by_venue(played_matches: DataFrame) -> DataFrame:
    margin = F.col("home_score").cast("long") - F.col("away_score")
    return played_matches.groupBy("neutral").agg(
        F.count("*").alias("n_matches"),
        *outcome_shares(),
        F.avg(margin).alias("mean_margin")
    )


def rank_teams_by_points_share(
    played_matches: DataFrame, count: int = 20, min_matches: int = 30
) -> DataFrame:
    """Return the top `count` teams by share of available points won, among those with at least `min_matches`."""
    totals = (
        team_series(played_matches)
        .groupBy("team")
        .agg(F.count("*").alias("n_matches"), F.sum("points").alias("points"))
    )
    eligible = totals.filter(F.col("n_matches") >= min_matches)
    sort_order = [F.desc("points_share"), F.desc("n_matches"), F.asc("team")]
    top_teams = (
        eligible.withColumn("points_share", F.col("points") / (3 * F.col("n_matches")))
        .orderBy(sort_order)
        .limit(count)
    )
    return top_teams.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def compare_with_friendlies(played_matches: DataFrame) -> DataFrame:
    """Return goal and outcome rates per tournament, with goal and draw ratios relative to friendlies."""
    tournament_matches = played_matches.filter(F.col("tournament").isNotNull())
    tournament_stats = tournament_matches.groupBy("tournament").agg(
        F.count("*").alias("n_matches"),
        F.avg(_total_goals()).alias("goals_per_match"),
        *outcome_shares()
    )
    baseline = tournament_stats.filter(F.col("tournament") == FRIENDLY).select(
        F.struct("goals_per_match", "draw_share")
    )
    ratios = {
        "goals_ratio": F.try_divide("goals_per_match", "friendly.goals_per_match"),
        "draw_ratio": F.try_divide("draw_share", "friendly.draw_share"),
    }
    return (
        tournament_stats.withColumn("friendly", baseline.scalar())
        .withColumns(ratios)
        .drop("friendly", "away_win_share")
    )


def estimate_distinct_scorers(goals: DataFrame) -> DataFrame:
    """Return goals and approximate distinct scorers per team and decade, plus a per-team rollup with era "all".

    HyperLogLog sketches are built once per decade and merged for the rollup. The standard error is about 1.6%, and
    small counts are exact or nearly so.
    """
    # Hash the name because the HLL sketch ignores empty strings.
    scorer_hash = F.when(F.col("scorer").isNotNull(), F.xxhash64("scorer"))
    decade_sketches = (
        placed_goals(goals)
        .groupBy("team", decade(F.col("match_date")).alias("decade"))
        .agg(F.count("*").alias("goals"), F.hll_sketch_agg(scorer_hash).alias("sketch"))
    )
    era_sketches = decade_sketches.withColumn(
        "era", F.explode(F.array(F.col("decade").cast("string"), F.lit("all")))
    )
    return era_sketches.groupBy("team", "era").agg(
        F.sum("goals").alias("goals"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("scorers"),
    )
