"""Forecast evaluation metrics and reports.

The reports take scored rows: one per `model_name` and match, with three probabilities, the true `result`, the
`prediction` and its `loss`. Logged forecasts and the library's own models are evaluated by the same code.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.measures import ratio_or_zero, fraction_where
from touchline.functions.outcomes import (
    DRAW,
    HOME_WIN,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    is_result,
    is_correct_prediction,
    most_likely_outcome,
    log_loss,
)
from touchline.operators.history import team_series
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import latest_per_key
from touchline.schemas import SIDES

# Minimum number of prior matches for each experience band.
EXPERIENCE_BANDS = {"0-9": 0, "10-49": 10, "50-199": 50, "200+": 200}


def final_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per model and match among those whose three probabilities are all in [0, 1]."""
    valid_forecasts = forecasts.filter(F.col("seq").isNotNull())
    for name in PROBABILITY_COLUMNS:
        valid_forecasts = valid_forecasts.filter(F.col(name).between(0.0, 1.0))
    return latest_per_key(
        valid_forecasts, ["model_name", "seq"], ["issued_at", "forecast_id"]
    )


def score_forecasts(forecasts: DataFrame, played: DataFrame) -> DataFrame:
    """Join the output of `final_forecasts` to played matches and add `prediction` and `loss`."""
    return forecasts.join(played, "seq").withColumns(
        {"prediction": most_likely_outcome(), "loss": log_loss()}
    )


def quality_metrics(*names: str) -> list[Column]:
    """Return the named aggregate expressions over scored rows. The naive baseline always predicts a home win."""
    metrics = {
        "n_matches": F.count("*"),
        "accuracy": fraction_where(is_correct_prediction()),
        "naive_accuracy": fraction_where(is_result(HOME_WIN)),
        "log_loss": F.avg("loss"),
        "draw_recall": ratio_or_zero(
            F.count_if(is_result(DRAW) & is_correct_prediction()),
            F.count_if(is_result(DRAW)),
        ),
        "mean_confidence": F.avg(F.greatest(*PROBABILITY_COLUMNS)),
    }
    return [metrics[name].alias(name) for name in names]


def model_quality(scored: DataFrame) -> DataFrame:
    metrics = quality_metrics(
        "n_matches", "accuracy", "naive_accuracy", "log_loss", "draw_recall"
    )
    return scored.groupBy("model_name").agg(*metrics)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count matches per (result, prediction) pair. Returns nine rows per model, including zero counts."""
    cells = (
        F.struct(
            F.lit(result).alias("result"),
            F.lit(prediction).alias("prediction"),
            F.count_if(is_result(result) & (F.col("prediction") == prediction)).alias(
                "n_matches"
            ),
        )
        for result, prediction in product(OUTCOMES, repeat=2)
    )
    return (
        scored.groupBy("model_name")
        .agg(F.array(*cells).alias("cells"))
        .select("model_name", F.inline("cells"))
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and outcome, plus macro and support-weighted averages."""

    def class_metrics(outcome: str) -> Column:
        true_positives = F.count_if(is_result(outcome) & is_correct_prediction())
        support = F.count_if(is_result(outcome))
        predicted_positives = F.count_if(F.col("prediction") == outcome)
        return F.struct(
            F.lit(outcome).alias("outcome"),
            ratio_or_zero(true_positives, predicted_positives).alias("class_precision"),
            ratio_or_zero(true_positives, support).alias("class_recall"),
            ratio_or_zero(2 * true_positives, predicted_positives + support).alias(
                "f1"
            ),
            support.alias("support"),
        )

    per_model = scored.groupBy("model_name").agg(
        F.array(*map(class_metrics, OUTCOMES)).alias("classes")
    )
    per_class = per_model.select("model_name", F.inline("classes"))
    # Explode each class into its own row and one row for each of the two averages, with the corresponding weight.
    weights = F.create_map(
        "outcome",
        F.lit(1),
        F.lit("macro_avg"),
        F.lit(1),
        F.lit("weighted_avg"),
        "support",
    )
    weighted = per_class.select("*", F.explode(weights).alias("label", "weight"))
    averages = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in ("class_precision", "class_recall", "f1")
    )
    return weighted.groupBy("model_name", "label").agg(
        *averages, F.sum("support").alias("support")
    )


def quality_by_period(scored: DataFrame) -> DataFrame:
    """Compute each model's metrics per year and venue type, with subtotals labelled "all"."""
    year = F.year("match_date").cast("string")
    venue = F.when(F.col("neutral"), "neutral").otherwise("home")
    keys = ["model_name", "match_year", "venue"]
    grouping_sets = [
        keys,
        ["model_name", "match_year"],
        ["model_name", "venue"],
        ["model_name"],
    ]
    return (
        scored.withColumns({"match_year": year, "venue": venue})
        .groupingSets(grouping_sets, *keys)
        .agg(*quality_metrics("n_matches", "accuracy", "naive_accuracy", "log_loss"))
        .fillna("all", ["match_year", "venue"])
    )


def quality_by_experience(scored: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each model's metrics, banded by the less experienced team's number of valid matches on earlier days."""
    # Pre-aggregate by day so that each team's window partition has at most one row per date, regardless of skew.
    prior_days_window = (
        Window.partitionBy("team")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    experience = (
        team_series(matches)
        .groupBy("team", "match_date")
        .agg(
            F.coalesce(F.sum(F.count("*")).over(prior_days_window), F.lit(0)).alias(
                "experience"
            )
        )
    )
    for side in SIDES:
        scored = lookup_join(
            scored, experience, {f"{side}_team": "team", "match_date": "match_date"}
        )
        scored = scored.withColumnRenamed("experience", f"{side}_experience")
    min_experience = F.least("home_experience", "away_experience")
    band = F.coalesce(
        *(
            F.when(min_experience >= threshold, name)
            for name, threshold in reversed(EXPERIENCE_BANDS.items())
        )
    )
    metrics = quality_metrics("n_matches", "accuracy", "log_loss", "mean_confidence")
    return scored.groupBy("model_name", band.alias("band")).agg(*metrics)


def compare_models_pairwise(scored: DataFrame) -> DataFrame:
    """Compare each pair of models on the matches that both forecast.

    Matches are pre-aggregated by pattern, that is, by which models forecast them and which were correct. Models are
    paired per pattern rather than per match, so that step does not grow with the number of matches.
    """
    predictions = F.sort_array(
        F.collect_list(
            F.struct("model_name", is_correct_prediction().alias("right"), "loss")
        )
    )
    per_match = scored.groupBy("seq").agg(predictions.alias("calls"))
    pattern = F.transform("calls", lambda prediction: prediction.dropFields("loss"))
    per_pattern = (
        per_match.select(pattern.alias("pattern"), F.inline("calls"))
        .groupBy("pattern", "model_name", "right")
        .agg(F.count("*").alias("matches"), F.sum("loss").alias("loss"))
    )
    model_pairs = per_pattern.select(
        "*", F.inline("pattern").alias("rival", "rival_right")
    )

    is_model_a = F.col("model_name") < F.col("rival")
    is_correct = F.col("right")
    is_other_correct = F.col("rival_right")

    def sum_where(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    return (
        model_pairs.filter(F.col("model_name") != F.col("rival"))
        .groupBy(
            F.least("model_name", "rival").alias("model_a"),
            F.greatest("model_name", "rival").alias("model_b"),
        )
        .agg(
            sum_where("matches", is_model_a).alias("n_matches"),
            sum_where("matches", is_model_a & is_correct & is_other_correct).alias(
                "both_right"
            ),
            sum_where("matches", is_model_a & is_correct & ~is_other_correct).alias(
                "only_a_right"
            ),
            sum_where("matches", is_model_a & ~is_correct & is_other_correct).alias(
                "only_b_right"
            ),
            (sum_where("loss", is_model_a) / sum_where("matches", is_model_a)).alias(
                "log_loss_a"
            ),
            (sum_where("loss", ~is_model_a) / sum_where("matches", is_model_a)).alias(
                "log_loss_b"
            ),
        )
    )
