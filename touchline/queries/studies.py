"""Descriptive statistics over the match history."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.history import played_matches
from touchline.operators.studies import (
    rank_teams_by_points_share,
    compare_with_friendlies,
    estimate_distinct_scorers,
    results_by_venue,
    scoring_by_decade,
)
from touchline.queries.history import PLAYED_MATCHES_SQL, TEAM_MATCH_SERIES_SQL
from touchline.sources.tables import read_table


def goals_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and draw rate by decade."""
    return scoring_by_decade(
        played_matches(read_table(spark, data_dir, "match_results"))
    )


GOALS_BY_DECADE_SQL = f"""
SELECT (year(match_date) // 10 * 10)::INT AS decade, count(*) AS n_matches,
       (sum(home_score) + sum(away_score))::BIGINT AS goals, goals / n_matches AS goals_per_match,
       avg((result = 'draw')::INT) AS draw_share
FROM ({PLAYED_MATCHES_SQL})
GROUP BY decade
"""


def home_advantage_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the home team's results at home and at neutral venues."""
    return results_by_venue(
        played_matches(read_table(spark, data_dir, "match_results"))
    )


HOME_ADVANTAGE_BY_VENUE_SQL = f"""
SELECT neutral, count(*) AS n_matches, avg((result = 'home_win')::INT) AS home_win_share,
       avg((result = 'draw')::INT) AS draw_share, avg((result = 'away_win')::INT) AS away_win_share,
       (sum(home_score) - sum(away_score)) / count(*) AS mean_margin
FROM ({PLAYED_MATCHES_SQL})
GROUP BY neutral
"""


def top_teams_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 teams by share of available points won, among teams with at least 30 matches."""
    return rank_teams_by_points_share(
        played_matches(read_table(spark, data_dir, "match_results"))
    )


TOP_TEAMS_BY_POINTS_SQL = f"""
WITH totals AS (
    SELECT team, count(*) AS n_matches, sum(points)::BIGINT AS points, sum(points) / (3 * count(*)) AS points_share
    FROM ({TEAM_MATCH_SERIES_SQL})
    WHERE gf IS NOT NULL AND ga IS NOT NULL
    GROUP BY team
    HAVING count(*) >= 30)
SELECT row_number() OVER (ORDER BY points_share DESC, n_matches DESC, team)::INT AS place, *
FROM totals
QUALIFY place <= 20
"""


def tournaments_versus_friendlies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tournament's goal and outcome rates against friendlies as the baseline."""
    return compare_with_friendlies(
        played_matches(read_table(spark, data_dir, "match_results"))
    )


TOURNAMENTS_VERSUS_FRIENDLIES_SQL = f"""
WITH tournaments AS (
    SELECT tournament, count(*) AS n_matches, (sum(home_score) + sum(away_score)) / count(*) AS goals_per_match,
           avg((result = 'home_win')::INT) AS home_win_share, avg((result = 'draw')::INT) AS draw_share
    FROM ({PLAYED_MATCHES_SQL})
    WHERE tournament IS NOT NULL
    GROUP BY tournament),
friendly AS (FROM tournaments WHERE tournament = 'Friendly')
SELECT *, goals_per_match / (SELECT nullif(goals_per_match, 0) FROM friendly) AS goals_ratio,
       draw_share / (SELECT nullif(draw_share, 0) FROM friendly) AS draw_ratio
FROM tournaments
"""


def approx_scorer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of scorers for each team, per decade and overall."""
    return estimate_distinct_scorers(read_table(spark, data_dir, "goalscorers"))
