"""Save the model and the team snapshot, and serve predictions from them without retraining."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.models.lineup import CALIBRATED, DEFAULT_MODEL_SUITE, Lineup
from touchline.operators.fixtures import (
    ANSWER_COLUMNS,
    accepted,
    prediction_documents,
    rejected,
    screen_fixtures,
    with_answers,
)
from touchline.operators.groundwork import (
    NO_PRECOMPUTED_TABLES,
    PrecomputedTables,
    precompute_tables,
)
from touchline.operators.history import MATCH_ORDER, team_series, valid_matches
from touchline.operators.ordered import with_row_number
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.snapshot import build_snapshot
from touchline.operators.splits import DEFAULT_CUTOFFS, Cutoffs, TimeSplit
from touchline.operators.tournaments import (
    latest_entrants,
    generate_candidate_fixtures,
    compute_title_odds,
)
from touchline.plans.training import read_examples
from touchline.schemas import FIXTURES_SCHEMA
from touchline.sources.formats import (
    read_snapshot,
    read_snapshot_members,
    write_keyed_snapshot,
    write_recipe,
    write_snapshot,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table, read_tables
from touchline.sources.versions import VersionedFolder, publish, write_tables

MODEL_OUTPUT = "model"
SNAPSHOT_OUTPUT = "snapshot"
TEAM_STATE_OUTPUT = "team_state"
PREDICTIONS_OUTPUT = "predictions"


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    output_dir: str,
    tag: str = "run",
    **reports: DataFrame,
) -> None:
    """Publish the model and any accompanying reports together as one new version."""
    with VersionedFolder(spark, f"{output_dir}/{MODEL_OUTPUT}").new_version(
        tag
    ) as version_dir:
        model.save(f"{version_dir}/pipeline")
        write_tables(spark, version_dir, reports)


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    version = VersionedFolder(spark, f"{output_dir}/{MODEL_OUTPUT}").latest()
    return PipelineModel.load(f"{version.path}/pipeline")


def save_snapshot(
    snapshot: DataFrame,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    tag: str = "run",
) -> DataFrame:
    """Publish a new serving snapshot with the recipe it was built from, and return the reloaded snapshot."""
    spark = snapshot.sparkSession
    with VersionedFolder(spark, f"{output_dir}/{SNAPSHOT_OUTPUT}").new_version(
        tag
    ) as version_dir:
        write_snapshot(snapshot, f"{version_dir}/teams")
        write_recipe(spark, recipe, version_dir)
    return load_snapshot(spark, output_dir)


def load_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    version = VersionedFolder(spark, f"{output_dir}/{SNAPSHOT_OUTPUT}").latest()
    return read_snapshot(spark, f"{version.path}/teams")


def write_team_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    tag: str = "run",
    groundwork: PrecomputedTables = NO_PRECOMPUTED_TABLES,
) -> DataFrame:
    """Compute each team's current features from the full history and save them as the serving snapshot."""
    matches = valid_matches(read_table(spark, input_dir, "match_results"))
    snapshot = build_snapshot(
        matches, read_table(spark, input_dir, "goalscorers"), recipe, groundwork
    )
    return save_snapshot(snapshot, output_dir, recipe, tag)


def write_team_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Publish the JSON snapshot file that a prediction service loads, and return its entries as read back.

    Teams are ordered by their first match, with the home side before the away side.
    """
    matches = valid_matches(read_table(spark, input_dir, "match_results"))
    snapshot = build_snapshot(
        matches, read_table(spark, input_dir, "goalscorers"), recipe
    )
    first_matches = (
        team_series(matches)
        .groupBy("team")
        .agg(F.min(F.struct(*MATCH_ORDER, "is_away")).alias("debut"))
    )
    with VersionedFolder(
        spark, f"{output_dir}/{TEAM_STATE_OUTPUT}"
    ).new_version() as version_dir:
        write_keyed_snapshot(
            snapshot.join(first_matches, "team"), ["debut"], f"{version_dir}/teams.json"
        )
        write_recipe(spark, recipe, version_dir)
    return read_snapshot_members(spark, get_team_state_path(spark, output_dir))


def get_team_state_path(spark: SparkSession, output_dir: str) -> str:
    version = VersionedFolder(spark, f"{output_dir}/{TEAM_STATE_OUTPUT}").latest()
    return f"{version.path}/teams.json"


def prepare_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> None:
    """Build and save only the serving artifacts (calibrated model and snapshot), skipping model comparison."""
    results, goals = read_tables(spark, input_dir, "match_results", "goalscorers")
    precomputed = precompute_tables(valid_matches(results), goals)

    def train() -> None:
        split = TimeSplit(
            materialize(read_examples(spark, input_dir, precomputed)), cutoffs
        )
        save_model(spark, lineup.fit(CALIBRATED, split), output_dir)

    run_concurrently(
        spark,
        train,
        lambda: write_team_snapshot(
            spark, input_dir, output_dir, groundwork=precomputed
        ),
    )


def list_teams(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the teams in the saved snapshot, numbered in code point order, with the total team count."""
    teams = load_snapshot(spark, output_dir).select("team")
    return with_row_number(teams, [], ["team"], "sort_position").withColumn(
        "total", teams.groupBy().count().scalar()
    )


def write_predictions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the fixtures with the saved model and snapshot. Publish predictions, JSON documents and rejections."""
    validated = screen_fixtures(
        read_table(spark, input_dir, "fixtures"), load_snapshot(spark, output_dir)
    )
    predictions = with_answers(
        accepted(validated), load_model(spark, output_dir)
    ).select(*FIXTURES_SCHEMA.names, *ANSWER_COLUMNS)
    with VersionedFolder(
        spark, f"{output_dir}/{PREDICTIONS_OUTPUT}"
    ).new_version() as version_dir:
        saved_predictions = write_tables(
            spark,
            version_dir,
            {"answers": predictions, "rejected": rejected(validated)},
        )["answers"]
        prediction_documents(saved_predictions).write.json(f"{version_dir}/documents")
    return saved_predictions


def predict_match(
    spark: SparkSession,
    output_dir: str,
    home_team: str,
    away_team: str,
    neutral: bool = False,
) -> dict:
    """Return the prediction document for one ad hoc fixture. Raises `ValueError` if the fixture is rejected."""
    fixture = spark.createDataFrame(
        [(0, home_team, away_team, neutral)], FIXTURES_SCHEMA
    )
    validated = screen_fixtures(fixture, load_snapshot(spark, output_dir))
    rejection = rejected(validated).first()
    if rejection:
        raise ValueError(
            f"cannot predict {home_team!r} against {away_team!r}: {rejection.reason}"
        )
    document = prediction_documents(
        with_answers(validated, load_model(spark, output_dir))
    ).drop("fixture_id")
    return json.loads(document.select(F.to_json(F.struct("*"))).first()[0])


def read_prediction_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each published JSON `document` as a string, keyed by `fixture_id`."""
    version = VersionedFolder(spark, f"{output_dir}/{PREDICTIONS_OUTPUT}").latest()
    fixture_id = (
        F.get_json_object("value", "$.fixture_id").cast("long").alias("fixture_id")
    )
    return spark.read.text(f"{version.path}/documents").select(
        fixture_id, F.col("value").alias("document")
    )


def write_tournament_lookup(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the saved model's neutral-venue prediction for every pairing of each tournament's latest entrants."""
    entrants = latest_entrants(
        valid_matches(read_table(spark, input_dir, "match_results"))
    )
    predictions = with_answers(
        generate_candidate_fixtures(entrants, load_snapshot(spark, output_dir)),
        load_model(spark, output_dir),
    )
    lookup_table = predictions.select(
        "tournament",
        "home_team",
        "away_team",
        "home_elo",
        "away_elo",
        *PROBABILITY_COLUMNS,
    )
    return publish(
        spark, f"{output_dir}/tournament_matchups", {"predictions": lookup_table}
    )["predictions"]


def write_title_odds(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish each entrant's odds in a seeded knockout of its tournament, using the saved model and snapshot."""
    entrants = latest_entrants(
        valid_matches(read_table(spark, input_dir, "match_results"))
    )
    odds = compute_title_odds(
        entrants, load_snapshot(spark, output_dir), load_model(spark, output_dir)
    )
    return publish(spark, f"{output_dir}/title_odds", {"odds": odds})["odds"]
