"""Queries for pre-match, current and historical Elo ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.elo import current_ratings, estimate_ratings, rate_matches
from touchline.operators.pools import summarize_pools
from touchline.operators.rating_views import (
    outcomes_by_gap,
    sweep_elo_params,
    year_end_rankings,
)
from touchline.operators.replay import rating_moves
from touchline.operators.splits import DEFAULT_CUTOFFS
from touchline.operators.warm_up import ERROR
from touchline.plans.reports import write_rating_history
from touchline.queries.history import (
    TEAM_MATCH_SERIES_SQL,
    VALID_MATCHES_SQL,
    read_valid_matches,
)
from touchline.sources.scratch import create_scratch_folder

_PRE_MATCH_COLUMNS = (
    "seq",
    "home_elo_pre",
    "away_elo_pre",
    "elo_diff",
    "expected_home",
)

# Replays the `games` relation one match at a time, keeping each ladder's ratings in a list. In addition to the match
# columns, each row needs its `ladder` and Elo parameters: `k`, `home_advantage` and the score of an `unplayed` match.
REPLAY_SQL = """
WITH RECURSIVE
slots AS MATERIALIZED (
    SELECT team, row_number() OVER () AS slot
    FROM (SELECT home_team AS team FROM games UNION SELECT away_team FROM games)),
steps AS MATERIALIZED (
    SELECT games.*, hosts.slot AS h, guests.slot AS a,
           row_number() OVER (PARTITION BY ladder ORDER BY match_date, seq) AS step,
           if(neutral, 0, home_advantage) AS bonus,
           CASE WHEN home_score > away_score THEN 1 WHEN home_score < away_score THEN 0
                WHEN home_score = away_score THEN 0.5 ELSE unplayed END::DOUBLE AS score
    FROM games JOIN slots hosts ON hosts.team = home_team JOIN slots guests ON guests.team = away_team),
replay(ladder, step, ratings, home_elo_pre, away_elo_pre, expected_home) AS (
    SELECT ladder, 0::BIGINT, (SELECT list(1500::DOUBLE) FROM slots), 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM steps WHERE step = 1
    UNION ALL
    SELECT ladder, step,
           list_transform(ratings, lambda rating, slot: rating + k * (score - e) * ((slot = h)::INT - (slot = a)::INT)),
           ratings[h], ratings[a], e
    FROM (SELECT steps.*, ratings, 1 / (1 + pow(10, -(ratings[h] - ratings[a] + bonus) / 400)) AS e
          FROM replay JOIN steps ON steps.ladder = replay.ladder AND steps.step = replay.step + 1))
SELECT steps.*, home_elo_pre, away_elo_pre, home_elo_pre - away_elo_pre AS elo_diff, expected_home,
       k * (score - expected_home) AS elo_change
FROM steps JOIN replay USING (ladder, step)
"""

REPLAYED_SIDES_SQL = f"""
SELECT ladder, step, seq, match_date, unnest([home_team, away_team]) AS team,
       unnest([home_elo_pre, away_elo_pre]) AS elo_pre,
       unnest([home_elo_pre + elo_change, away_elo_pre - elo_change]) AS elo_post
FROM ({REPLAY_SQL})
"""

DEFAULT_ELO_MATCHES_SQL = f"SELECT *, 0 AS ladder, 30 AS k, 65 AS home_advantage, 0.5 AS unplayed FROM ({VALID_MATCHES_SQL})"
RATED_MATCHES_SQL = (
    f"WITH games AS ({DEFAULT_ELO_MATCHES_SQL}) SELECT * FROM ({REPLAY_SQL})"
)
RATED_SIDES_SQL = f"WITH games AS ({DEFAULT_ELO_MATCHES_SQL}) {REPLAYED_SIDES_SQL}"


def elo_pre_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-match ratings and the home team's expected score for every valid match."""
    return rate_matches(read_valid_matches(spark, data_dir)).select(*_PRE_MATCH_COLUMNS)


ELO_PRE_MATCH_SQL = f"SELECT seq, home_elo_pre, away_elo_pre, elo_diff, expected_home FROM ({RATED_MATCHES_SQL})"


def approx_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `elo_pre_match` to about one rating point, for pools where an exact replay is too slow."""
    return estimate_ratings(read_valid_matches(spark, data_dir)).select(
        *_PRE_MATCH_COLUMNS, ERROR
    )


def elo_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rating before and after each of its matches, as an audit trail."""
    rating_changes = rating_moves(rate_matches(read_valid_matches(spark, data_dir)))
    return rating_changes.select("seq", "match_date", "team", "elo_pre", "elo_post")


ELO_UPDATE_SQL = (
    f"SELECT seq, match_date, team, elo_pre, elo_post FROM ({RATED_SIDES_SQL})"
)


def elo_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest unrounded rating, usable as the initial state for rating later matches."""
    return current_ratings(read_valid_matches(spark, data_dir))


ELO_CURRENT_SQL = f"""
SELECT team, arg_max(elo_post, step) AS elo, count(*) AS n_matches, max(match_date) AS last_date
FROM ({RATED_SIDES_SQL})
GROUP BY team
"""


def elo_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final ratings independently for each tournament, using only that tournament's matches."""
    matches = read_valid_matches(spark, data_dir, "tournament").filter(
        F.col("tournament").isNotNull()
    )
    return current_ratings(matches, by=["tournament"]).drop("last_date")


ELO_BY_TOURNAMENT_SQL = f"""
WITH games AS (SELECT * REPLACE (tournament AS ladder) FROM ({DEFAULT_ELO_MATCHES_SQL}) WHERE tournament IS NOT NULL)
SELECT ladder AS tournament, team, arg_max(elo_post, step) AS elo, count(*) AS n_matches
FROM ({REPLAYED_SIDES_SQL})
GROUP BY ladder, team
"""


def elo_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test prediction error for nine combinations of K-factor and home advantage."""
    return sweep_elo_params(read_valid_matches(spark, data_dir), DEFAULT_CUTOFFS.test)


ELO_PARAMETER_SWEEP_SQL = f"""
WITH settings AS (
    SELECT k, home_advantage, k || '/' || home_advantage AS ladder
    FROM (SELECT k, unnest([0, 65, 100]) AS home_advantage FROM (SELECT unnest([20, 30, 40]) AS k))),
games AS (
    SELECT *, 0.5 AS unplayed, unnest((SELECT list(settings) FROM settings), recursive := true)
    FROM ({VALID_MATCHES_SQL})),
errors AS (
    SELECT ladder, match_date, pow(score - expected_home, 2) AS error
    FROM ({REPLAY_SQL})
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT k, home_advantage,
       avg(error) FILTER (match_date < '2018-01-01') AS train_error,
       avg(error) FILTER (match_date >= '2018-01-01') AS test_error
FROM settings LEFT JOIN errors USING (ladder)
GROUP BY k, home_advantage
"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each team's ratings with validity intervals (SCD Type 2) for point-in-time lookups."""
    return write_rating_history(spark, data_dir, create_scratch_folder(spark))


RATING_HISTORY_SQL = f"""
SELECT team, match_date AS valid_from, lead(match_date) OVER (PARTITION BY team ORDER BY match_date) AS valid_to,
       count(*) AS n_matches, arg_max(elo_post, step) AS elo
FROM ({RATED_SIDES_SQL})
GROUP BY team, match_date
"""


def elo_year_end_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by year-end rating, among the teams that played in each year."""
    return year_end_rankings(rate_matches(read_valid_matches(spark, data_dir)))


ELO_YEAR_END_RANKINGS_SQL = f"""
WITH year_ends AS (
    SELECT year(match_date)::INT AS match_year, team, arg_max(elo_post, step) AS elo, count(*) AS n_matches
    FROM ({RATED_SIDES_SQL})
    GROUP BY ALL)
SELECT match_year, row_number() OVER (PARTITION BY match_year ORDER BY round(elo, 6) DESC, team)::INT AS place,
       team, elo, n_matches
FROM year_ends
QUALIFY place <= 10
"""


def outcomes_by_elo_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare win, draw and loss rates with the mean expected score for each rating-difference bin."""
    return outcomes_by_gap(rate_matches(read_valid_matches(spark, data_dir)))


OUTCOMES_BY_ELO_GAP_SQL = f"""
SELECT neutral, (floor((elo_diff + 25) / 50) * 50)::INT AS gap, count(*) AS n_matches,
       avg((result = 'home_win')::INT) AS home_win_share, avg((result = 'draw')::INT) AS draw_share,
       avg((result = 'away_win')::INT) AS away_win_share, avg(expected_home) AS mean_expected
FROM ({RATED_MATCHES_SQL})
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY ALL
"""


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (pools) of the match graph. Ratings are only comparable within a pool."""
    return summarize_pools(read_valid_matches(spark, data_dir))


RATING_POOLS_SQL = f"""
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT team, opponent, count(*) FILTER (side = 'home') AS hosted FROM ({TEAM_MATCH_SERIES_SQL}) GROUP BY ALL),
reachable(team, other) AS (
    SELECT team, team FROM links
    UNION
    SELECT reachable.team, opponent FROM reachable JOIN links ON links.team = other),
members AS (SELECT team, min(other) AS pool FROM reachable GROUP BY team),
sizes AS (
    SELECT pool, count(DISTINCT team) AS pool_teams, sum(hosted)::BIGINT AS pool_matches
    FROM members JOIN links USING (team)
    GROUP BY pool)
SELECT team, pool, pool_teams, pool_matches FROM members JOIN sizes USING (pool)
"""
