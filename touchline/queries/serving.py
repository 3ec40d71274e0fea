"""Queries for the team snapshot and predictions for upcoming fixtures."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.fixtures import (
    accepted,
    rejected,
    screen_fixtures,
    with_fixture_features,
)
from touchline.operators.form import current_form
from touchline.operators.history import distinct_teams
from touchline.operators.scoring import current_scoring
from touchline.plans.serving import (
    list_teams,
    prepare_serving,
    read_prediction_documents,
    write_predictions,
    write_team_snapshot,
    write_team_state,
    write_title_odds,
    write_tournament_lookup,
)
from touchline.plans.staleness import backtest_serving
from touchline.queries.features import TEAM_DAY_GOALS_SQL
from touchline.queries.history import TEAM_MATCH_SERIES_SQL, read_valid_matches
from touchline.queries.ratings import REPLAYED_SIDES_SQL, DEFAULT_ELO_MATCHES_SQL
from touchline.schemas import FEATURES
from touchline.sources.scratch import materialize, create_scratch_folder
from touchline.sources.tables import read_table


def latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's unrounded form over its last five matches."""
    return current_form(read_valid_matches(spark, data_dir))


LATEST_FORM_SQL = f"""
SELECT team, count(*)::INT AS window_matches, max(match_date) AS last_date,
       avg(points) AS form_points, avg(gf) AS form_gf, avg(ga) AS form_ga
FROM (FROM ({TEAM_MATCH_SERIES_SQL}) QUALIFY match_no > max(match_no) OVER (PARTITION BY team) - 5)
GROUP BY team
"""


def latest_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's unrounded penalty share and scorer diversity over its last ten days with a recorded goal."""
    return current_scoring(read_table(spark, data_dir, "goalscorers"))


LATEST_SCORING_PROFILE_SQL = f"""
SELECT team, count(*)::INT AS window_days, max(match_date) AS last_date, sum(goals)::BIGINT AS goals,
       sum(pen_goals) / sum(goals) AS pen_share, avg(distinct_scorers) AS scorer_diversity
FROM (FROM ({TEAM_DAY_GOALS_SQL}) QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_date DESC) <= 10)
GROUP BY team
"""

SERVING_FEATURES_SQL = f"""
WITH games AS (SELECT * REPLACE (0 AS unplayed) FROM ({DEFAULT_ELO_MATCHES_SQL}))
SELECT team, elo, form_points, form_gf, form_ga,
       coalesce(pen_share, 0) AS pen_share, coalesce(scorer_diversity, 1) AS scorer_diversity
FROM (SELECT team, arg_max(elo_post, step) AS elo FROM ({REPLAYED_SIDES_SQL}) GROUP BY team)
JOIN ({LATEST_FORM_SQL}) USING (team)
LEFT JOIN ({LATEST_SCORING_PROFILE_SQL}) USING (team)
"""


def team_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team's current rating, form and scoring profile as JSON for serving, and read it back."""
    return write_team_snapshot(spark, data_dir, create_scratch_folder(spark))


# The inner round() removes floating-point error so that exact ties, such as 203/400, round half to even.
TEAM_SNAPSHOT_SQL = f"""
SELECT team, round_even(elo * 10, 0) / 10 AS elo,
       round_even(round(COLUMNS(* EXCLUDE (team, elo)) * 1000, 9), 0) / 1000
FROM ({SERVING_FEATURES_SQL})
"""


def export_team_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot as a single JSON object keyed by team, and read it back as one row per member."""
    return write_team_state(spark, data_dir, create_scratch_folder(spark))


def team_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams available in the saved snapshot, in sorted order."""
    output_dir = create_scratch_folder(spark)
    write_team_snapshot(spark, data_dir, output_dir)
    return list_teams(spark, output_dir)


TEAM_CATALOG_SQL = f"""
SELECT team, row_number() OVER (ORDER BY team) AS sort_position, count(*) OVER () AS total
FROM (SELECT DISTINCT team FROM ({TEAM_MATCH_SERIES_SQL}))
"""


def rejected_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures that fail validation, with the rejection reason and any unknown team name."""
    teams = materialize(distinct_teams(read_valid_matches(spark, data_dir)))
    checked_fixtures = screen_fixtures(read_table(spark, data_dir, "fixtures"), teams)
    return rejected(checked_fixtures).select("fixture_id", "reason", "unknown_team")


REJECTION_REASON_SQL = f"""
CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
     WHEN home_team NOT IN (SELECT team FROM ({TEAM_CATALOG_SQL})) THEN 'unknown_home'
     WHEN away_team NOT IN (SELECT team FROM ({TEAM_CATALOG_SQL})) THEN 'unknown_away'
     WHEN home_team = away_team OR 'draw' IN (home_team, away_team) THEN 'ambiguous' END
"""

REJECTED_FIXTURES_SQL = f"""
SELECT fixture_id, reason,
       CASE reason WHEN 'unknown_home' THEN home_team WHEN 'unknown_away' THEN away_team END AS unknown_team
FROM (SELECT *, {REJECTION_REASON_SQL} AS reason FROM fixtures)
WHERE reason IS NOT NULL
"""


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fifteen model features for each valid fixture from both teams' snapshot rows."""
    checked_fixtures = screen_fixtures(
        read_table(spark, data_dir, "fixtures"), team_snapshot(spark, data_dir)
    )
    return with_fixture_features(accepted(checked_fixtures)).select(
        "fixture_id", *FEATURES
    )


FIXTURE_FEATURES_SQL = f"""
WITH snapshot AS MATERIALIZED ({TEAM_SNAPSHOT_SQL})
SELECT fixture_id, h.elo AS home_elo_pre, a.elo AS away_elo_pre, h.elo - a.elo AS elo_diff,
       h.form_points AS home_form_points, a.form_points AS away_form_points,
       h.form_points - a.form_points AS form_points_diff,
       h.form_gf AS home_form_gf, a.form_gf AS away_form_gf, h.form_ga AS home_form_ga, a.form_ga AS away_form_ga,
       h.pen_share AS home_pen_share, a.pen_share AS away_pen_share,
       h.scorer_diversity AS home_scorer_diversity, a.scorer_diversity AS away_scorer_diversity,
       coalesce(neutral, false)::INT AS is_neutral
FROM fixtures
ANTI JOIN ({REJECTED_FIXTURES_SQL}) USING (fixture_id)
JOIN snapshot h ON h.team = home_team
JOIN snapshot a ON a.team = away_team
"""


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for each valid fixture, after saving and reloading the model and snapshot."""
    output_dir = create_scratch_folder(spark)
    prepare_serving(spark, data_dir, output_dir)
    return write_predictions(spark, data_dir, output_dir)


def prediction_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response document for each valid fixture, exactly as it was written."""
    output_dir = create_scratch_folder(spark)
    prepare_serving(spark, data_dir, output_dir)
    write_predictions(spark, data_dir, output_dir)
    return read_prediction_documents(spark, output_dir)


def tournament_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of neutral-venue predictions for every possible matchup in each tournament."""
    output_dir = create_scratch_folder(spark)
    prepare_serving(spark, data_dir, output_dir)
    return write_tournament_lookup(spark, data_dir, output_dir)


def tournament_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's probability of reaching the final and of winning, assuming a seeded knockout format."""
    output_dir = create_scratch_folder(spark)
    prepare_serving(spark, data_dir, output_dir)
    return write_title_odds(spark, data_dir, output_dir)


def serving_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and prediction quality per test year for fresh features and yearly or frozen snapshots."""
    return backtest_serving(spark, data_dir, create_scratch_folder(spark))
