"""Data quality audits for known issues that distort features without failing any job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.history import team_series
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import drop_overlap, with_overlap
from touchline.operators.pools import find_pools
from touchline.operators.recipe import Recipe
from touchline.operators.scoring import SCORING_WINDOW, TEAM_DAY_KEYS, placed_goals
from touchline.operators.snapshot import compute_team_features
from touchline.schemas import SCORING_COLUMNS


def reconcile_goals(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Return team-days whose `recorded` goal rows differ from the goals `scored` in matches, labelled by `issue`."""
    match_goals = team_series(matches).select(*TEAM_DAY_KEYS, "seq", "gf")
    combined = match_goals.unionByName(
        placed_goals(goals).select(*TEAM_DAY_KEYS), allowMissingColumns=True
    )
    daily_totals = combined.groupBy(*TEAM_DAY_KEYS).agg(
        F.count("seq").alias("n_matches"),
        F.coalesce(F.sum("gf"), F.lit(0)).alias("scored"),
        F.count_if(F.col("seq").isNull()).alias("recorded"),
    )
    issue = (
        F.when(F.col("n_matches") == 0, "no_match")
        .when(F.col("recorded") == 0, "unrecorded")
        .when(F.col("recorded") < F.col("scored"), "too_few")
        .otherwise("too_many")
    )
    return daily_totals.filter(F.col("scored") != F.col("recorded")).withColumn(
        "issue", issue
    )


def find_same_day_leaks(
    matches: DataFrame, goals: DataFrame, window: int = SCORING_WINDOW
) -> DataFrame:
    """Find match sides whose scoring window includes a same-day match, which leaks the goals of their own match.

    `later_matches` counts the same-day matches that the ratings treat as played afterwards.
    """
    series, day_window = with_overlap(
        team_series(matches), TEAM_DAY_KEYS, ["is_away", "seq"], window
    )
    windowed = drop_overlap(
        series.withColumn(
            "seen", F.collect_list("seq").over(day_window.rowsBetween(-window, -1))
        )
    )
    day_goals = placed_goals(goals).groupBy(*TEAM_DAY_KEYS).count()
    return lookup_join(
        windowed.filter(F.size("seen") > 0), day_goals, TEAM_DAY_KEYS
    ).select(
        "seq",
        "side",
        "team",
        "match_date",
        F.size("seen").alias("same_day_matches"),
        F.size(F.filter("seen", lambda other_seq: other_seq > F.col("seq"))).alias(
            "later_matches"
        ),
        F.coalesce("count", F.lit(0)).alias("day_goals"),
    )


def serving_skew(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each team's unrounded serving features alongside those that training would compute for its next match."""
    pools = find_pools(matches)
    features = ("elo", *SCORING_COLUMNS)
    training_df = compute_team_features(
        matches, goals, Recipe(as_in_training=True), pools
    ).alias("train")
    serving_df = compute_team_features(matches, goals, pools=pools).alias("serve")
    return training_df.join(serving_df, "team").select(
        "team",
        *(
            F.col(f"{mode}.{feature}").alias(f"{mode}_{feature}")
            for feature in features
            for mode in ("train", "serve")
        ),
    )
