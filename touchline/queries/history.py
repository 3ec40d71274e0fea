"""Queries for chronological and per-team views of the match history."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.form import get_recent_matches
from touchline.operators.history import (
    TEAM_ORDER,
    invalid_matches,
    team_series,
    valid_matches,
)
from touchline.operators.ordered import with_row_number
from touchline.plans.reports import write_labelled_history
from touchline.schemas import FIXTURE_AND_SCORE_COLUMNS
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table

RESULT_SQL = """
CASE WHEN home_score > away_score THEN 'home_win' WHEN home_score = away_score THEN 'draw' ELSE 'away_win' END
"""

VALID_MATCHES_SQL = f"""
SELECT *, {RESULT_SQL} AS result
FROM match_results
WHERE match_date IS NOT NULL AND neutral IS NOT NULL AND home_team <> away_team
"""

PLAYED_MATCHES_SQL = f"SELECT * FROM ({VALID_MATCHES_SQL}) WHERE home_score IS NOT NULL AND away_score IS NOT NULL"


def read_valid_matches(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the valid matches, selecting the fixture and score columns plus any `extra_cols`."""
    return valid_matches(read_table(spark, data_dir, "match_results")).select(
        *FIXTURE_AND_SCORE_COLUMNS, *extra_cols
    )


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label valid matches with their outcome and chronological index, and quarantine invalid ones with a reason."""
    return write_labelled_history(spark, data_dir, create_scratch_folder(spark))


LABELLED_HISTORY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY match_date, seq) - 1 AS match_id FROM ({VALID_MATCHES_SQL})
"""


def invalid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows excluded from features and ratings, each with a rejection reason so that it can be fixed."""
    return invalid_matches(read_table(spark, data_dir, "match_results"))


INVALID_RESULTS_SQL = f"""
SELECT *, CASE WHEN match_date IS NULL THEN 'missing_date'
               WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
               WHEN home_team = away_team THEN 'same_team'
               ELSE 'missing_neutral' END AS reason
FROM match_results ANTI JOIN ({VALID_MATCHES_SQL}) USING (seq)
"""


def team_match_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and match, numbered within each team, with goals for, goals against and points."""
    series = team_series(read_valid_matches(spark, data_dir))
    numbered = with_row_number(series, ["team"], TEAM_ORDER, "match_no")
    return numbered.select(
        "seq",
        "side",
        "match_date",
        "team",
        "opponent",
        "gf",
        "ga",
        "points",
        "match_no",
    )


TEAM_MATCH_SERIES_SQL = f"""
WITH sides(seq, side, match_date, team, opponent, gf, ga) AS (
    SELECT seq, 'home', match_date, home_team, away_team, home_score, away_score FROM ({VALID_MATCHES_SQL})
    UNION ALL
    SELECT seq, 'away', match_date, away_team, home_team, away_score, home_score FROM ({VALID_MATCHES_SQL}))
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points,
       row_number() OVER (PARTITION BY team ORDER BY match_date, side DESC, seq) AS match_no
FROM sides
"""


def last_matches_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five most recent matches, which determine its current form."""
    recent_matches = get_recent_matches(
        team_series(read_valid_matches(spark, data_dir))
    )
    return recent_matches.select(
        "team", "recency", "seq", "match_date", "side", "opponent", "gf", "ga"
    )


LAST_MATCHES_PER_TEAM_SQL = f"""
SELECT team, row_number() OVER (PARTITION BY team ORDER BY match_no DESC)::INT AS recency,
       seq, match_date, side, opponent, gf, ga
FROM ({TEAM_MATCH_SERIES_SQL})
QUALIFY recency <= 5
"""
