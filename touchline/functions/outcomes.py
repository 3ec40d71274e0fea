"""Match outcome labels and expressions that derive predictions and losses from outcome probabilities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN = "home_win"
DRAW = "draw"
AWAY_WIN = "away_win"
OUTCOMES = (HOME_WIN, DRAW, AWAY_WIN)
PROBABILITY_COLUMNS = tuple(f"p_{outcome}" for outcome in OUTCOMES)

# Machine epsilon. Log loss clips probabilities to this minimum so that a confident wrong prediction has finite loss.
MIN_PROBABILITY = 2.220446049250313e-16


def is_played() -> Column:
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def match_result() -> Column:
    """Return the outcome label from the home team's perspective. A null score is labelled as an away win."""
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return (
        F.when(home_score > away_score, HOME_WIN)
        .when(home_score == away_score, DRAW)
        .otherwise(AWAY_WIN)
    )


def match_points(goals_for: Column, goals_against: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 for a loss or a null score."""
    return (
        F.when(goals_for > goals_against, 3)
        .when(goals_for == goals_against, 1)
        .otherwise(0)
    )


def is_result(outcome: str) -> Column:
    return F.col("result") == outcome


def is_correct_prediction() -> Column:
    return F.col("prediction") == F.col("result")


def most_likely_outcome() -> Column:
    """Return the outcome with the highest probability, breaking ties in favour of away win, then draw."""
    p_home, p_draw, p_away = map(F.col, PROBABILITY_COLUMNS)
    return (
        F.when((p_away >= p_draw) & (p_away >= p_home), AWAY_WIN)
        .when(p_draw >= p_home, DRAW)
        .otherwise(HOME_WIN)
    )


def log_loss() -> Column:
    """Return the negative log of the probability assigned to the actual result."""
    p_actual = F.coalesce(
        *(F.when(is_result(outcome), F.col(f"p_{outcome}")) for outcome in OUTCOMES)
    )
    return F.lit(0.0) - F.log(F.greatest(p_actual, F.lit(MIN_PROBABILITY)))


def normalise_probabilities(scores: Mapping[str, Column]) -> dict[str, Column]:
    """Normalise non-negative outcome scores into probability columns, which are uniform if all scores are zero."""
    total = scores[HOME_WIN] + scores[DRAW] + scores[AWAY_WIN]
    uniform = F.lit(1 / len(OUTCOMES))
    return {
        f"p_{outcome}": F.coalesce(F.try_divide(scores[outcome], total), uniform)
        for outcome in OUTCOMES
    }


def one_vs_rest() -> Column:
    """Explode each forecast into three rows, one per outcome, with `outcome`, `probability` and `happened` columns."""
    outcome_structs = (
        F.struct(
            F.lit(outcome).alias("outcome"),
            F.col(f"p_{outcome}").alias("probability"),
            is_result(outcome).alias("happened"),
        )
        for outcome in OUTCOMES
    )
    return F.inline(F.array(*outcome_structs))
