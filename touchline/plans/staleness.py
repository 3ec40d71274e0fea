"""Measure the impact of snapshot staleness by backtesting serving over the test years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import log_loss
from touchline.models.lineup import CALIBRATED, DEFAULT_MODEL_SUITE, Lineup
from touchline.operators.evaluation import quality_metrics
from touchline.operators.fixtures import rejection_reason, with_fixture_features
from touchline.operators.groundwork import PrecomputedTables, precompute_tables
from touchline.operators.history import distinct_teams, valid_matches
from touchline.operators.joins import lookup_join
from touchline.operators.snapshot import build_yearly_snapshots
from touchline.operators.splits import DEFAULT_CUTOFFS, TEST, Cutoffs
from touchline.plans.modelling import split_for_modelling
from touchline.plans.serving import load_model, save_model
from touchline.plans.training import build_examples
from touchline.schemas import FEATURES, FIXTURE_AND_SCORE_COLUMNS, SIDES
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_tables
from touchline.sources.versions import publish

_BACKTEST_KEYS = ["policy", "match_year"]


def backtest_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Save a calibrated model, and publish its coverage and quality per test year under three refresh policies.

    "fresh" uses point-in-time features for each match, "yearly" uses the snapshot as of 1 January of the match's year,
    and "frozen" uses the snapshot from the first test year. Quality is measured only on matches that the frozen
    snapshot can serve. `elo_error` is the mean absolute difference between the served and fresh rating gaps.
    """
    results, goals = read_tables(spark, input_dir, "match_results", "goalscorers")
    matches = valid_matches(results).select(*FIXTURE_AND_SCORE_COLUMNS)
    precomputed = precompute_tables(matches, goals)
    backtest_dir = f"{output_dir}/serving_backtest"
    split = split_for_modelling(build_examples(results, goals, precomputed), cutoffs)
    test_rows = split.period(TEST).join(
        matches.select("seq", "home_team", "away_team", "neutral"), "seq"
    )
    test_rows = test_rows.withColumns(
        {"match_year": F.year("match_date"), "own_gap": F.col("elo_diff")}
    )
    serving_features, _ = run_concurrently(
        spark,
        lambda: materialize(
            _simulate_serving_features(
                test_rows, matches, goals, cutoffs.test.year, precomputed
            )
        ),
        lambda: save_model(spark, lineup.fit(CALIBRATED, split), backtest_dir),
    )

    servable_keys = serving_features.filter(
        (F.col("policy") == "frozen") & ~F.col("is_rejected")
    ).select("seq")
    scored = (
        load_model(spark, backtest_dir)
        .transform(serving_features.join(servable_keys, "seq"))
        .withColumn("loss", log_loss())
    )
    elo_error = F.avg(F.abs(F.col("elo_diff") - F.col("own_gap"))).alias("elo_error")
    quality = scored.groupBy(_BACKTEST_KEYS).agg(
        *quality_metrics("naive_accuracy", "accuracy", "log_loss"), elo_error
    )
    coverage = serving_features.groupBy(_BACKTEST_KEYS).agg(
        F.count("*").alias("test_rows"), F.count_if("is_rejected").alias("rejected")
    )
    return publish(
        spark,
        f"{backtest_dir}/report",
        {"policies": coverage.join(quality, _BACKTEST_KEYS, "left")},
    )["policies"]


def _simulate_serving_features(
    test_rows: DataFrame,
    matches: DataFrame,
    goals: DataFrame,
    first_year: int,
    precomputed: PrecomputedTables,
) -> DataFrame:
    """Return each test row once per `policy`, with the features that policy would serve and an `is_rejected` flag."""
    year_by_policy = F.create_map(
        F.lit("yearly"), "match_year", F.lit("frozen"), F.lit(first_year)
    )
    fixtures = materialize(
        test_rows.drop(*FEATURES).select(
            "*", F.explode(year_by_policy).alias("policy", "year")
        )
    )
    snapshots = materialize(
        build_yearly_snapshots(
            matches, goals, materialize(distinct_teams(fixtures, ["year"])), precomputed
        )
    )
    for side in SIDES:
        side_snapshots = snapshots.select("team.*", F.struct("*").alias(side))
        fixtures = lookup_join(
            fixtures, side_snapshots, {f"{side}_team": "team", "year": "year"}
        )
    stale = with_fixture_features(fixtures).withColumn(
        "is_rejected", rejection_reason().isNotNull()
    )
    fresh = test_rows.withColumns(
        {"policy": F.lit("fresh"), "is_rejected": F.lit(False)}
    )
    columns = [*_BACKTEST_KEYS, "seq", "result", "own_gap", "is_rejected", *FEATURES]
    return fresh.select(columns).union(stale.select(columns))
