"""Queries for pre-match features, the training table and its splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.features import with_features
from touchline.operators.form import pre_match_form
from touchline.operators.history import with_result
from touchline.operators.profiling import feature_percentiles, measure_drift
from touchline.operators.scoring import aggregate_daily_totals, pre_match_scoring
from touchline.operators.splits import DEFAULT_CUTOFFS, TEST, class_weights
from touchline.plans.feature_store import assemble_training_table
from touchline.plans.training import (
    read_examples,
    write_point_in_time_features,
    write_splits,
    write_training_table,
)
from touchline.plans.tuning import refresh_features
from touchline.queries.history import (
    LABELLED_HISTORY_SQL,
    TEAM_MATCH_SERIES_SQL,
    VALID_MATCHES_SQL,
    read_valid_matches,
)
from touchline.queries.ratings import (
    ELO_PRE_MATCH_SQL,
    REPLAYED_SIDES_SQL,
    DEFAULT_ELO_MATCHES_SQL,
)
from touchline.schemas import FEATURES
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table

FEATURE_LIST_SQL = ", ".join(FEATURES)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' mean points and goals over the five matches preceding each match."""
    return pre_match_form(read_valid_matches(spark, data_dir))


ROLLING_FORM_SQL = f"""
WITH form AS (
    SELECT seq, side, avg(points) OVER previous AS points, avg(gf) OVER previous AS gf, avg(ga) OVER previous AS ga
    FROM ({TEAM_MATCH_SERIES_SQL})
    WINDOW previous AS (PARTITION BY team ORDER BY match_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT seq, h.points AS home_form_points, a.points AS away_form_points, h.gf AS home_form_gf, a.gf AS away_form_gf,
       h.ga AS home_form_ga, a.ga AS away_form_ga
FROM form h JOIN form a USING (seq)
WHERE h.side = 'home' AND a.side = 'away'
"""


def team_day_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded goals, penalties and distinct scorers per team and date."""
    return aggregate_daily_totals(read_table(spark, data_dir, "goalscorers"))


TEAM_DAY_GOALS_SQL = """
SELECT match_date, team, count(*) AS goals, count(*) FILTER (penalty) AS pen_goals,
       count(DISTINCT scorer) AS distinct_scorers
FROM goalscorers
WHERE match_date IS NOT NULL AND team IS NOT NULL
GROUP BY match_date, team
"""


def goalscorer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' penalty share and mean distinct scorer count over the ten matches preceding each match."""
    return pre_match_scoring(
        read_valid_matches(spark, data_dir), read_table(spark, data_dir, "goalscorers")
    )


GOALSCORER_FEATURES_SQL = f"""
WITH profiles AS (
    SELECT seq, side, coalesce(sum(pen_goals) OVER previous / sum(goals) OVER previous, 0) AS pen_share,
           coalesce(avg(coalesce(distinct_scorers, 0)) OVER previous, 1) AS diversity
    FROM ({TEAM_MATCH_SERIES_SQL}) LEFT JOIN ({TEAM_DAY_GOALS_SQL}) USING (match_date, team)
    WINDOW previous AS (PARTITION BY team ORDER BY match_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT seq, h.pen_share AS home_pen_share, a.pen_share AS away_pen_share,
       h.diversity AS home_scorer_diversity, a.diversity AS away_scorer_diversity
FROM profiles h JOIN profiles a USING (seq)
WHERE h.side = 'home' AND a.side = 'away'
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fifteen features for every valid match, including team debuts, which the training table excludes."""
    features = with_features(
        read_valid_matches(spark, data_dir), read_table(spark, data_dir, "goalscorers")
    )
    return features.select("seq", *FEATURES)


MATCH_FEATURES_SQL = f"""
SELECT seq, {FEATURE_LIST_SQL}
FROM (SELECT *, home_form_points - away_form_points AS form_points_diff, neutral::INT AS is_neutral
      FROM match_results
      JOIN ({ELO_PRE_MATCH_SQL}) USING (seq)
      JOIN ({ROLLING_FORM_SQL}) USING (seq)
      JOIN ({GOALSCORER_FEATURES_SQL}) USING (seq))
"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled matches with no null features to CSV and read them back."""
    return write_training_table(spark, data_dir, create_scratch_folder(spark))


TRAINING_TABLE_SQL = f"""
SELECT * FROM ({LABELLED_HISTORY_SQL}) JOIN (FROM ({MATCH_FEATURES_SQL}) WHERE COLUMNS(*) IS NOT NULL) USING (seq)
"""


def stored_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the training table by joining separately stored feature groups without a shuffle."""
    return assemble_training_table(spark, data_dir, create_scratch_folder(spark))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every valid match using only the results and goals that arrived before its match date."""
    return write_point_in_time_features(spark, data_dir, create_scratch_folder(spark))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH match_results AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM result_feed),
arrivals AS (SELECT DISTINCT seq, greatest(match_date, arrived_at::DATE) AS known FROM result_feed),
goals AS (SELECT DISTINCT *, greatest(match_date, arrived_at::DATE) AS known FROM goal_feed),
series AS (FROM ({TEAM_MATCH_SERIES_SQL}) JOIN arrivals USING (seq)),
games AS (
    SELECT * REPLACE (known AS match_date, place AS seq)
    FROM (SELECT *, row_number() OVER (ORDER BY match_date, seq) AS place
          FROM ({DEFAULT_ELO_MATCHES_SQL}) JOIN arrivals USING (seq))),
ratings AS (SELECT team, match_date, arg_max(elo_post, step) AS elo FROM ({REPLAYED_SIDES_SQL}) GROUP BY ALL),
seen AS (
    SELECT series.*, morning,
           row_number() OVER (PARTITION BY series.team, morning ORDER BY match_no DESC) AS recency
    FROM (SELECT DISTINCT team, match_date AS morning FROM series) mornings
    JOIN series ON series.team = mornings.team AND known < morning
    QUALIFY recency <= 10),
tallied AS (
    SELECT seen.team, morning, recency, points, gf, ga, count(goal_id) AS n_goals,
           count(*) FILTER (penalty) AS pen_goals, count(DISTINCT scorer) AS scorers
    FROM seen LEFT JOIN goals ON goals.team = seen.team AND goals.match_date = seen.match_date AND goals.known < morning
    GROUP BY ALL),
profiles AS (
    SELECT team, morning AS match_date, avg(points) FILTER (recency <= 5) AS form_points,
           avg(gf) FILTER (recency <= 5) AS form_gf, avg(ga) FILTER (recency <= 5) AS form_ga,
           sum(pen_goals) / nullif(sum(n_goals), 0) AS pen_share, avg(scorers) AS diversity
    FROM tallied
    GROUP BY team, morning),
sides AS (
    SELECT seq, side, coalesce(elo, 1500) AS elo, form_points, form_gf, form_ga,
           coalesce(pen_share, 0) AS pen_share, coalesce(diversity, 1) AS diversity
    FROM series LEFT JOIN profiles USING (team, match_date)
    ASOF LEFT JOIN ratings ON ratings.team = series.team AND series.match_date > ratings.match_date)
SELECT seq, match_date, result, h.elo AS home_elo_pre, a.elo AS away_elo_pre, h.elo - a.elo AS elo_diff,
       h.form_points AS home_form_points, a.form_points AS away_form_points,
       h.form_points - a.form_points AS form_points_diff, h.form_gf AS home_form_gf, a.form_gf AS away_form_gf,
       h.form_ga AS home_form_ga, a.form_ga AS away_form_ga, h.pen_share AS home_pen_share,
       a.pen_share AS away_pen_share, h.diversity AS home_scorer_diversity, a.diversity AS away_scorer_diversity,
       neutral::INT AS is_neutral
FROM ({VALID_MATCHES_SQL}) JOIN sides h USING (seq) JOIN sides a USING (seq)
WHERE h.side = 'home' AND a.side = 'away'
"""


def temporal_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training, calibration and test splits, and return their row counts, date ranges and label counts."""
    return write_splits(spark, data_dir, create_scratch_folder(spark))


TEMPORAL_SPLITS_SQL = f"""
WITH assigned AS (
    SELECT match_date, result,
           CASE WHEN match_date < '2014-01-01' THEN 'core' WHEN match_date < '2018-01-01' THEN 'calib'
                ELSE 'test' END AS split
    FROM ({TRAINING_TABLE_SQL}))
SELECT split, count(result) AS n_rows, min(match_date) AS first_date, max(match_date) AS last_date,
       count(*) FILTER (result = 'home_win') AS home_wins, count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = 'away_win') AS away_wins
FROM (SELECT unnest(['core', 'calib', 'test']) AS split) LEFT JOIN assigned USING (split)
GROUP BY split
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that each outcome contributes equally to training.

    Only form features can be null, so the training rows can be identified without ratings or goals. Form depends only
    on earlier matches, so the test period can be filtered out up front.
    """
    matches = read_valid_matches(spark, data_dir).filter(~DEFAULT_CUTOFFS.covers(TEST))
    return class_weights(
        with_result(matches).join(pre_match_form(matches).dropna(), "seq", "left_semi")
    )


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT result, count(*) AS n_rows, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM ({VALID_MATCHES_SQL}) JOIN (FROM ({ROLLING_FORM_SQL}) WHERE COLUMNS(*) IS NOT NULL) USING (seq)
WHERE match_date < '2018-01-01'
GROUP BY result
"""

FEATURE_VALUES_SQL = f"""
SELECT match_date, feature, value::DOUBLE AS value
FROM (UNPIVOT ({TRAINING_TABLE_SQL}) ON {FEATURE_LIST_SQL} INTO NAME feature VALUE value)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each feature's mean between the training and test periods."""
    return measure_drift(read_examples(spark, data_dir), DEFAULT_CUTOFFS.test)


FEATURE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT feature, if(match_date < '2018-01-01', value, NULL) AS train,
           if(match_date >= '2018-01-01', value, NULL) AS test
    FROM ({FEATURE_VALUES_SQL}))
SELECT feature, avg(train) AS train_mean, avg(test) AS test_mean,
       stddev_pop(train) AS train_std, stddev_pop(test) AS test_std,
       if(count(DISTINCT train) > 1, (avg(test) - avg(train)) / stddev_pop(train), NULL) AS shift
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN observed USING (feature)
GROUP BY feature
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles per feature to show its spread and tails."""
    return feature_percentiles(read_examples(spark, data_dir))


def tuned_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the Elo parameters on the training period, write the training table and snapshot, and return the table."""
    recipe, training_df = refresh_features(
        spark, data_dir, create_scratch_folder(spark)
    )
    param_columns = (
        F.lit(getattr(recipe, name)).cast("int").alias(name)
        for name in ("k", "home_advantage")
    )
    return training_df.select(
        "seq", *param_columns, "match_id", "match_date", "result", *FEATURES
    )
