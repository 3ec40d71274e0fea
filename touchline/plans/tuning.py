"""Tune the Elo parameters and use them to build the training and serving features."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators.history import valid_matches
from touchline.operators.rating_views import sweep_elo_params
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.splits import DEFAULT_CUTOFFS
from touchline.plans.serving import write_team_snapshot
from touchline.plans.training import write_training_table
from touchline.schemas import FIXTURE_AND_SCORE_COLUMNS
from touchline.sources.tables import read_table


def tune_ratings(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_CUTOFFS.test
) -> Recipe:
    """Return the recipe whose K-factor and home advantage minimise prediction error on matches before the cutoff.

    Errors are rounded to nine decimal places, and ties go to the smallest `k`, then the smallest `home_advantage`.
    Falls back to the default recipe if there are no played matches.
    """
    matches = valid_matches(read_table(spark, input_dir, "match_results")).select(
        *FIXTURE_AND_SCORE_COLUMNS
    )
    errors = sweep_elo_params(
        matches.filter(F.col("match_date") < cutoff), cutoff
    ).dropna(subset=["train_error"])
    best = (
        errors.orderBy(F.round("train_error", 9), "k", "home_advantage")
        .select("k", "home_advantage")
        .first()
    )
    return Recipe(**best.asDict()) if best else DEFAULT_RECIPE


def refresh_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFFS.test,
    **overrides: float
) -> tuple[Recipe, DataFrame]:
    """Write the training table and team snapshot with the same recipe, and return the recipe and the table read back.

    `overrides` sets fields of `Recipe`. Tuning runs first unless both `k` and `home_advantage` are provided.
    """
    skip_tuning = {"k", "home_advantage"} <= overrides.keys()
    recipe = replace(
        DEFAULT_RECIPE if skip_tuning else tune_ratings(spark, input_dir, cutoff),
        **overrides
    )
    training_df, _ = run_concurrently(
        spark,
        lambda: write_training_table(spark, input_dir, output_dir, recipe),
        lambda: write_team_snapshot(spark, input_dir, output_dir, recipe),
    )
    return recipe, training_df
