"""Each tournament's latest entrants, their candidate fixtures and their title odds."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.operators.fixtures import with_answers
from touchline.operators.history import distinct_teams
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import with_row_number
from touchline.settings import SHUFFLE_PARTITIONS
from touchline.sources.scratch import release_materialized, materialize

# The tournament name of matches outside any competition.
FRIENDLY = "Friendly"


def latest_entrants(matches: DataFrame) -> DataFrame:
    """Return the teams that played in each competition during the calendar year of its latest match."""
    competitive = matches.filter(F.col("tournament") != FRIENDLY).withColumn(
        "year", F.year("match_date")
    )
    latest_years = competitive.groupBy("tournament").agg(F.max("year").alias("year"))
    return distinct_teams(
        lookup_join(competitive, latest_years, ["tournament", "year"], "left_semi"),
        ["tournament"],
    )


def generate_candidate_fixtures(
    entrants: DataFrame, snapshot: DataFrame, tile_teams: int = 500
) -> DataFrame:
    """Return a neutral-venue fixture for each ordered pair of a tournament's entrants, with both snapshot rows.

    The output is inherently quadratic, so the self-join is tiled to spread a large tournament across tasks: entrants
    are hashed into groups of about `tile_teams`, and each pair of groups is joined independently.
    """
    return _generate_team_pairs(
        materialize(lookup_join(entrants, snapshot, ["team"], "inner")), tile_teams
    )


def _generate_team_pairs(entrants: DataFrame, tile_teams: int) -> DataFrame:
    group_counts = entrants.groupBy("tournament").agg(
        F.ceil(F.count("*") / tile_teams).alias("groups")
    )
    with_group_counts = lookup_join(entrants, group_counts, ["tournament"])
    tile_keys = ["tournament", "home_group", "away_group"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        # An explicit partition count stops Spark from coalescing tiles with small input but large output.
        return with_group_counts.select(
            "tournament",
            F.col("team").alias(f"{side}_team"),
            F.struct(entrants.drop("tournament").columns).alias(side),
            F.pmod(F.xxhash64("team"), "groups").alias(f"{side}_group"),
            F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias(
                f"{other_side}_group"
            ),
        ).repartition(
            SHUFFLE_PARTITIONS.get(with_group_counts.sparkSession), *tile_keys
        )

    pairs = (
        build_join_side("home", "away")
        .join(build_join_side("away", "home"), tile_keys)
        .drop("home_group", "away_group")
    )
    return pairs.filter(F.col("home_team") != F.col("away_team")).withColumn(
        "neutral", F.lit(True)
    )


def compute_title_odds(
    entrants: DataFrame, snapshot: DataFrame, model: Transformer, tile_teams: int = 500
) -> DataFrame:
    """Return each entrant's `seed` by rating and its probabilities of reaching the final and winning a seeded knockout.

    In a round of m slots, slot i plays slot m + 1 - i. The better seed is the home side at a neutral venue, and draws
    are split 50/50. The probabilities are exact, not simulated: any two entrants can meet in only one round, and a
    team's probability of advancing is the sum of its probabilities of beating each possible opponent, weighted by that
    opponent's probability of reaching the round.
    """
    rated = materialize(
        lookup_join(entrants, snapshot, ["team"], "inner").withColumn(
            "weakness", -F.col("elo")
        )
    )
    seeded = materialize(
        with_row_number(rated, ["tournament"], ["weakness", "team"], "seed")
    )
    predictions = with_answers(
        _generate_team_pairs(seeded, tile_teams).filter(
            F.col("home.seed") < F.col("away.seed")
        ),
        model,
    )
    p_home_advances = (F.col("p_home_win") + F.col("p_draw") / 2) / sum(
        map(F.col, PROBABILITY_COLUMNS)
    )
    side_structs = (
        F.struct(
            F.col(f"{side}.seed").alias("seed"),
            F.col(f"{other_side}.seed").alias("rival"),
            prob.alias("chance"),
        )
        for side, other_side, prob in (
            ("home", "away", p_home_advances),
            ("away", "home", 1 - p_home_advances),
        )
    )
    matchup_round = _rounds_before_final(F.col("home.seed"), F.col("away.seed")).alias(
        "round"
    )
    matchups = materialize(
        predictions.select(
            "tournament", matchup_round, F.inline(F.array(*side_structs))
        ),
        folders_by=["round"],
    )

    odds = materialize(
        seeded.select("tournament", "team", "seed", "elo", F.lit(1.0).alias("p_title"))
    )
    for rounds_left in range(matchups.agg(F.max("round")).first()[0] or 0, -1, -1):
        opponents = odds.select("tournament", F.col("seed").alias("rival"), "p_title")
        round_matchups = lookup_join(
            matchups.filter(F.col("round") == rounds_left),
            opponents,
            ["tournament", "rival"],
        )
        advance_probs = round_matchups.groupBy("tournament", "seed").agg(
            F.sum(F.col("chance") * F.col("p_title")).alias("through")
        )
        # `least` ignores the null for a team with a bye, and caps sums that exceed 1 due to floating-point error.
        updated_columns = {
            "p_final": F.col("p_title"),
            "p_title": F.col("p_title") * F.least("through", F.lit(1.0)),
        }
        previous_odds = odds
        odds = materialize(
            odds.join(advance_probs, ["tournament", "seed"], "left")
            .withColumns(updated_columns)
            .drop("through")
        )
        release_materialized(previous_odds)
    release_materialized(rated, seeded, matchups)
    return odds.select(
        "tournament", "team", F.col("seed").cast("int"), "elo", "p_final", "p_title"
    )


def _rounds_before_final(seed_a: Column, seed_b: Column) -> Column:
    """Return the round in which two seeds would meet, counting back from the final (0).

    Each round drops the top bit of a slot's Gray code. Two seeds meet in the round that drops the lowest differing bit.
    """
    seed_xor = (seed_a - 1).bitwiseXOR(seed_b - 1)
    gray_xor = seed_xor.bitwiseXOR(F.shiftright(seed_xor, 1))
    return F.bit_count(gray_xor.bitwiseAND(-gray_xor) - 1)
