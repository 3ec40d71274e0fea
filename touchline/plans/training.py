"""Build and write the training table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import is_played
from touchline.operators.features import (
    filter_complete_rows,
    build_training_rows,
    with_features,
)
from touchline.operators.groundwork import NO_PRECOMPUTED_TABLES, PrecomputedTables
from touchline.operators.history import invalid_matches, valid_matches, with_result
from touchline.operators.point_in_time import build_point_in_time_features
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.splits import DEFAULT_CUTOFFS, Cutoffs, summarise_splits
from touchline.plans.ingest import ingest_lines, ingest_folders, with_ingestion_seq
from touchline.schemas import FEATURES, FIXTURE_AND_SCORE_COLUMNS, TRAINING_TABLE_SCHEMA
from touchline.settings import REPLAY_SLICE_ROWS
from touchline.sources.formats import read_csv, write_csv, write_recipe
from touchline.sources.scratch import compact_for_write, materialize
from touchline.sources.tables import read_tables
from touchline.sources.versions import VersionedFolder, publish

TRAINING_OUTPUT = "training_table"
EXAMPLE_COLUMNS = ("seq", "match_date", "result", *FEATURES)


def build_examples(
    results: DataFrame,
    goals: DataFrame,
    precomputed: PrecomputedTables = NO_PRECOMPUTED_TABLES,
) -> DataFrame:
    """Build the training table with only the columns models read, avoiding row numbering and unused text columns."""
    matches = valid_matches(results).select(*FIXTURE_AND_SCORE_COLUMNS)
    exceeds_slice_size = results.count() > REPLAY_SLICE_ROWS.get(results.sparkSession)
    features = with_features(
        matches, goals, groundwork=precomputed, eager=exceeds_slice_size
    )
    return filter_complete_rows(with_result(features)).select(*EXAMPLE_COLUMNS)


def read_examples(
    spark: SparkSession,
    input_dir: str,
    precomputed: PrecomputedTables = NO_PRECOMPUTED_TABLES,
) -> DataFrame:
    return build_examples(
        *read_tables(spark, input_dir, "match_results", "goalscorers"), precomputed
    )


def write_training_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    *,
    drop_unplayed: bool = False,
    tag: str = "run",
) -> DataFrame:
    """Write a new version of the feature CSV and the invalid matches table, and return the features read back.

    A match without a score is labelled an away win, rated as a draw and earns no points. Set `drop_unplayed` to filter
    out these matches before computing features.
    """
    results, goals = read_tables(spark, input_dir, "match_results", "goalscorers")
    matches = valid_matches(results.filter(is_played()) if drop_unplayed else results)
    with VersionedFolder(spark, f"{output_dir}/{TRAINING_OUTPUT}").new_version(
        tag
    ) as version_dir:
        run_concurrently(
            spark,
            lambda: write_csv(
                build_training_rows(matches, goals, recipe), f"{version_dir}/features"
            ),
            lambda: compact_for_write(invalid_matches(results)).write.parquet(
                f"{version_dir}/invalid_matches"
            ),
        )
        write_recipe(spark, recipe, version_dir)
    return read_training_table(spark, output_dir)


def read_training_table(spark: SparkSession, output_dir: str) -> DataFrame:
    version = VersionedFolder(spark, f"{output_dir}/{TRAINING_OUTPUT}").latest()
    return read_csv(spark, f"{version.path}/features", TRAINING_TABLE_SCHEMA)


def write_training_table_from_lines(
    result_lines: DataFrame,
    goal_lines: DataFrame,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Ingest raw result and goal lines, then rebuild the feature CSV from all records accepted so far."""
    return _write_ingested_features(
        *ingest_lines(result_lines, goal_lines, output_dir), output_dir, recipe
    )


def write_training_table_from_folders(
    spark: SparkSession,
    results_dir: str,
    goals_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Ingest result and goal CSV folders, then rebuild the feature CSV as in `write_training_table_from_lines`."""
    return _write_ingested_features(
        *ingest_folders(spark, results_dir, goals_dir, output_dir), output_dir, recipe
    )


def _write_ingested_features(
    matches: DataFrame, goals: DataFrame, output_dir: str, recipe: Recipe
) -> DataFrame:
    spark = matches.sparkSession
    training_df = build_training_rows(
        materialize(with_ingestion_seq(matches)), goals, recipe
    ).drop("seq")
    with VersionedFolder(
        spark, f"{output_dir}/delivered_training_table"
    ).new_version() as version_dir:
        write_csv(training_df, f"{version_dir}/features")
        write_recipe(spark, recipe, version_dir)
    return read_csv(spark, f"{version_dir}/features", training_df.schema)


def write_point_in_time_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Publish features built only from feed records that arrived before each match, along with the invalid matches."""
    result_feed, goal_feed = read_tables(spark, input_dir, "result_feed", "goal_feed")
    matches = materialize(
        valid_matches(result_feed)
        .select(*FIXTURE_AND_SCORE_COLUMNS, "arrived_at")
        .distinct()
    )
    tables = {
        "features": build_point_in_time_features(matches, goal_feed.distinct(), recipe),
        "invalid_matches": invalid_matches(result_feed).distinct(),
    }
    return publish(spark, f"{output_dir}/point_in_time", tables)["features"]


def write_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Write the labelled feature rows partitioned by temporal split, and return a summary of the output."""
    examples = read_examples(spark, input_dir).withColumn("split", cutoffs.split_name())
    with VersionedFolder(spark, f"{output_dir}/splits").new_version() as version_dir:
        examples.write.partitionBy("split").parquet(f"{version_dir}/rows")
    return summarise_splits(
        spark.read.schema(examples.schema).parquet(f"{version_dir}/rows")
    )
