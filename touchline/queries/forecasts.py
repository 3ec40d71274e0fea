"""Queries that evaluate forecasts logged by external models."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.operators.curves import (
    draw_tradeoff,
    reliability_curve,
    sketched_reliability_curves,
)
from touchline.operators.evaluation import (
    classification_report,
    confusion_matrix,
    final_forecasts,
    compare_models_pairwise,
    model_quality,
    quality_by_experience,
    quality_by_period,
    score_forecasts,
)
from touchline.operators.history import played_matches
from touchline.operators.recalibration import recalibrate
from touchline.operators.splits import DEFAULT_CUTOFFS
from touchline.queries.history import (
    PLAYED_MATCHES_SQL,
    TEAM_MATCH_SERIES_SQL,
    read_valid_matches,
)
from touchline.sources.tables import read_table


def _read_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = played_matches(read_table(spark, data_dir, "match_results"))
    return score_forecasts(
        final_forecasts(read_table(spark, data_dir, "forecasts")), matches
    )


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid forecast per model and played match, with the result, predicted class and log loss."""
    return _read_scored_forecasts(spark, data_dir).select(
        "model_name",
        "seq",
        "forecast_id",
        "match_date",
        *PROBABILITY_COLUMNS,
        "result",
        "prediction",
        "loss",
    )


SCORED_FORECASTS_SQL = f"""
SELECT model_name, seq, forecast_id, match_date, p_home_win, p_draw, p_away_win, result,
       CASE greatest(p_home_win, p_draw, p_away_win) WHEN p_away_win THEN 'away_win' WHEN p_draw THEN 'draw'
            ELSE 'home_win' END AS prediction,
       -ln(greatest(CASE result WHEN 'home_win' THEN p_home_win WHEN 'draw' THEN p_draw ELSE p_away_win END,
                    2.220446049250313e-16)) AS loss
FROM forecasts JOIN ({PLAYED_MATCHES_SQL}) USING (seq)
WHERE p_home_win BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away_win BETWEEN 0 AND 1
  AND NOT isnan(p_home_win + p_draw + p_away_win)
QUALIFY row_number() OVER (PARTITION BY model_name, seq ORDER BY issued_at DESC, forecast_id DESC) = 1
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, log loss and draw recall, plus the baseline accuracy of predicting a home win."""
    return model_quality(_read_scored_forecasts(spark, data_dir))


QUALITY_METRICS_SQL = """
count(*) AS n_matches, avg((prediction = result)::INT) AS accuracy,
avg((result = 'home_win')::INT) AS naive_accuracy, avg(loss) AS log_loss
"""

FORECAST_METRICS_SQL = f"""
SELECT model_name, {QUALITY_METRICS_SQL},
       coalesce(avg((prediction = 'draw')::INT) FILTER (result = 'draw'), 0) AS draw_recall
FROM ({SCORED_FORECASTS_SQL})
GROUP BY model_name
"""


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and outcome, with macro and weighted averages."""
    return classification_report(_read_scored_forecasts(spark, data_dir))


PER_CLASS_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, label,
           coalesce(avg((result = label)::INT) FILTER (prediction = label), 0) AS class_precision,
           coalesce(avg((prediction = label)::INT) FILTER (result = label), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
           count(*) FILTER (result = label) AS support
    FROM (SELECT *, unnest(['home_win', 'draw', 'away_win']) AS label FROM ({SCORED_FORECASTS_SQL}))
    GROUP BY model_name, label)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg(class_precision, support), weighted_avg(class_recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with one row per actual and predicted outcome."""
    return confusion_matrix(_read_scored_forecasts(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
WITH scored AS ({SCORED_FORECASTS_SQL}),
cells AS (
    SELECT *, unnest(['home_win', 'draw', 'away_win']) AS prediction
    FROM (SELECT DISTINCT model_name, unnest(['home_win', 'draw', 'away_win']) AS result FROM scored))
SELECT model_name, result, prediction, count(seq) AS n_matches
FROM cells LEFT JOIN scored USING (model_name, result, prediction)
GROUP BY ALL
"""


def draw_reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted draw probability with the observed draw rate, binned by exact deciles."""
    return reliability_curve(_read_scored_forecasts(spark, data_dir))


DRAW_RELIABILITY_SQL = f"""
WITH scored AS ({SCORED_FORECASTS_SQL}),
deciles AS (
    SELECT model_name, list_transform(range(1, 10), lambda k: ascending[k * (len(ascending) - 1) // 10 + 1]) AS edges
    FROM (SELECT model_name, list(p_draw ORDER BY p_draw) AS ascending FROM scored GROUP BY model_name))
SELECT model_name, len(list_filter(edges, lambda edge: edge < p_draw))::INT AS bin, count(*) AS n_matches,
       avg(p_draw) AS mean_predicted, avg((result = 'draw')::INT) AS observed_rate
FROM scored JOIN deciles USING (model_name)
GROUP BY model_name, bin
"""


def approx_reliability_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability curves for all three outcomes, binned by approximate deciles."""
    return sketched_reliability_curves(_read_scored_forecasts(spark, data_dir))


def draw_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's trade-off between accuracy and draw recall across draw probability thresholds."""
    return draw_tradeoff(_read_scored_forecasts(spark, data_dir))


DRAW_TRADEOFF_SQL = f"""
WITH calls AS (
    SELECT model_name, threshold_pct::INT AS threshold_pct, result,
           CASE WHEN p_draw >= threshold_pct / 100 THEN 'draw' WHEN p_home_win > p_away_win THEN 'home_win'
                ELSE 'away_win' END AS called
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({SCORED_FORECASTS_SQL})))
SELECT model_name, threshold_pct, count(*) FILTER (called = 'draw') AS draws_called,
       avg((called = result)::INT) AS accuracy,
       coalesce(avg((called = 'draw')::INT) FILTER (result = 'draw'), 0) AS draw_recall
FROM calls
GROUP BY model_name, threshold_pct
"""


def quality_by_team_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast metrics by the less experienced team's prior match count, to detect bias against new teams."""
    return quality_by_experience(
        _read_scored_forecasts(spark, data_dir), read_valid_matches(spark, data_dir)
    )


QUALITY_BY_EXPERIENCE_SQL = f"""
WITH lesser AS (
    SELECT seq, min(earlier) AS experience
    FROM (SELECT seq, rank() OVER (PARTITION BY team ORDER BY match_date) - 1 AS earlier FROM ({TEAM_MATCH_SERIES_SQL}))
    GROUP BY seq)
SELECT model_name,
       CASE WHEN experience < 10 THEN '0-9' WHEN experience < 50 THEN '10-49' WHEN experience < 200 THEN '50-199'
            ELSE '200+' END AS band,
       count(*) AS n_matches, avg((prediction = result)::INT) AS accuracy, avg(loss) AS log_loss,
       avg(greatest(p_home_win, p_draw, p_away_win)) AS mean_confidence
FROM ({SCORED_FORECASTS_SQL}) JOIN lesser USING (seq)
GROUP BY model_name, band
"""


def quality_by_year_and_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by year and venue type (home or neutral), with subtotals."""
    return quality_by_period(_read_scored_forecasts(spark, data_dir))


QUALITY_BY_YEAR_AND_VENUE_SQL = f"""
WITH by_year AS (
    SELECT scored.*, neutral, unnest([year(scored.match_date)::VARCHAR, 'all']) AS match_year
    FROM ({SCORED_FORECASTS_SQL}) scored JOIN match_results USING (seq))
SELECT model_name, match_year, venue, {QUALITY_METRICS_SQL}
FROM (SELECT *, unnest([if(neutral, 'neutral', 'home'), 'all']) AS venue FROM by_year)
GROUP BY model_name, match_year, venue
"""


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the matches that both forecast."""
    return compare_models_pairwise(_read_scored_forecasts(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
WITH calls AS (SELECT model_name, seq, loss, prediction = result AS hit FROM ({SCORED_FORECASTS_SQL}))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_matches,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM calls a JOIN calls b ON a.seq = b.seq AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's forecasts from 2018 onwards using isotonic regression fitted on its earlier ones."""
    return recalibrate(
        _read_scored_forecasts(spark, data_dir), DEFAULT_CUTOFFS.test
    ).drop("match_date")


# Max-min formula for isotonic regression: fit(i) = max over start <= i of (min over end >= i of mean(y[start..end])).
ISOTONIC_CALIBRATION_SQL = f"""
WITH calls AS (
    SELECT model_name, seq, match_date, result, unnest(['home_win', 'draw', 'away_win']) AS outcome,
           unnest([p_home_win, p_draw, p_away_win]) AS x
    FROM ({SCORED_FORECASTS_SQL})),
points AS (
    SELECT model_name, outcome, x, count(*) AS n, count(*) FILTER (result = outcome) AS hits
    FROM calls WHERE match_date < '2018-01-01' GROUP BY ALL),
means AS (
    SELECT model_name, outcome, a.x AS start, b.x, sum(b.hits) OVER so_far / sum(b.n) OVER so_far AS mean
    FROM points a JOIN points b USING (model_name, outcome)
    WHERE a.x <= b.x
    WINDOW so_far AS (PARTITION BY model_name, outcome, a.x ORDER BY b.x)),
fit AS (
    SELECT model_name, outcome, x, max(least_mean) AS y
    FROM (SELECT *, min(mean) OVER (PARTITION BY model_name, outcome, start ORDER BY x DESC) AS least_mean FROM means)
    GROUP BY ALL),
mapped AS (
    SELECT c.model_name, seq, result, c.outcome,
           coalesce(lo.y + (hi.y - lo.y) * (c.x - lo.x) / (hi.x - lo.x), lo.y, hi.y) AS y
    FROM (FROM calls WHERE match_date >= '2018-01-01' AND model_name IN (SELECT model_name FROM points)) c
    ASOF LEFT JOIN fit lo ON lo.model_name = c.model_name AND lo.outcome = c.outcome AND c.x >= lo.x
    ASOF LEFT JOIN fit hi ON hi.model_name = c.model_name AND hi.outcome = c.outcome AND c.x < hi.x),
shares AS (SELECT *, coalesce(y / nullif(sum(y) OVER (PARTITION BY model_name, seq), 0), 1 / 3) AS p FROM mapped)
SELECT model_name, seq, result, max(p) FILTER (outcome = 'home_win') AS p_home_win,
       max(p) FILTER (outcome = 'draw') AS p_draw, max(p) FILTER (outcome = 'away_win') AS p_away_win
FROM shares
GROUP BY ALL
"""
