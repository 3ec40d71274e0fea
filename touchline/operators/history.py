"""Match history: validation, sort order, and reshaping between per-match and per-team rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import is_played, match_points, match_result
from touchline.operators.ordered import with_row_number
from touchline.schemas import SIDES

# Sort order for ratings and match IDs.
MATCH_ORDER = ("match_date", "seq")

# Sort order for a team's series. Unlike MATCH_ORDER, it puts home matches before away matches within a day.
TEAM_ORDER = ("match_date", "is_away", "seq")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions that a valid match must satisfy, keyed by rejection reason."""
    return {
        "missing_date": F.col("match_date").isNotNull(),
        "missing_team": F.col("home_team").isNotNull() & F.col("away_team").isNotNull(),
        "same_team": F.col("home_team") != F.col("away_team"),
        "missing_neutral": F.col("neutral").isNotNull(),
    }


def invalid_reason() -> Column:
    """Return the reason for the first validation rule that a match fails, or null for a valid match."""
    return F.coalesce(
        *(
            F.when(~condition, reason)
            for reason, condition in _validation_rules().items()
        )
    )


def valid_matches(results: DataFrame) -> DataFrame:
    """Keep matches with a date, a `neutral` flag and two different teams. Null scores and duplicates are allowed."""
    for condition in _validation_rules().values():
        results = results.filter(condition)
    return results


def invalid_matches(results: DataFrame) -> DataFrame:
    """Return the rows that `valid_matches` rejects, each with its `reason`."""
    return results.withColumn("reason", invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def with_result(matches: DataFrame) -> DataFrame:
    return matches.withColumn("result", match_result())


def played_matches(results: DataFrame) -> DataFrame:
    """Return valid matches that have both scores, with their `result`."""
    return with_result(valid_matches(results).filter(is_played()))


def with_match_id(matches: DataFrame, first_id: int = 0) -> DataFrame:
    """Add `match_id`, a chronological row number starting at `first_id`, unless the column already exists."""
    if "match_id" in matches.columns:
        return matches
    return with_row_number(matches, [], MATCH_ORDER, "match_id", first_id)


def explode_sides(
    matches: DataFrame,
    keep: Sequence[str],
    side_columns: Callable[[str, str], Mapping[str, Column]],
) -> DataFrame:
    """Explode each match into two rows in one scan, with `team` and the columns of `side_columns(side, other_side)`."""
    side_structs = (
        F.struct(
            F.col(f"{side}_team").alias("team"),
            *(
                value.alias(name)
                for name, value in side_columns(side, other_side).items()
            ),
        )
        for side, other_side in (SIDES, SIDES[::-1])
    )
    return matches.select(*keep, F.inline(F.array(*side_structs)))


def team_series(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per team and match, with the opponent, goals for (`gf`) and against (`ga`), and points."""

    def side_columns(side: str, other_side: str) -> dict[str, Column]:
        goals_for = F.col(f"{side}_score")
        goals_against = F.col(f"{other_side}_score")
        return {
            "side": F.lit(side),
            "is_away": F.lit(side == "away"),
            "opponent": F.col(f"{other_side}_team"),
            "gf": goals_for,
            "ga": goals_against,
            "points": match_points(goals_for, goals_against),
        }

    return explode_sides(matches, [*MATCH_ORDER, *keep], side_columns)


def pivot_sides(series: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Pivot two rows per match into one, with a `home_` and an `away_` column for each value column."""
    return series.groupBy("seq").agg(
        *(
            F.max(F.when(F.col("is_away") == (side == "away"), F.col(column))).alias(
                f"{side}_{column}"
            )
            for column in value_columns
            for side in SIDES
        )
    )


def distinct_teams(matches: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct teams in the matches, optionally grouped by the `group_by` columns."""
    return matches.select(
        *group_by, F.explode(F.array("home_team", "away_team")).alias("team")
    ).distinct()
