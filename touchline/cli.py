"""Run the batch and streaming jobs from the command line."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession

from touchline.models.joint_boosting import JointBoosting
from touchline.models.lineup import DEFAULT_MODEL_SUITE, Lineup
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.splits import DEFAULT_CUTOFFS, Cutoffs
from touchline.plans import (
    corrections,
    history,
    ingest,
    modelling,
    reports,
    serving,
    staleness,
    training,
    tuning,
)
from touchline.plans.custom_models import calibrate_classifiers, trace_boosting
from touchline.plans.feature_store import assemble_training_table
from touchline.plans.incremental import Ledger
from touchline.plans.refresh import refresh_all
from touchline.session import build_session
from touchline.sources.formats import read_keyed_snapshot
from touchline.sources.tables import read_table, read_tables
from touchline.streaming.feeds import read_feed
from touchline.streaming.history import start_history_updates
from touchline.streaming.monitor import start_monitor
from touchline.streaming.ratings import start_rating_updates
from touchline.streaming.requests import saved_release, start_answers, start_traffic
from touchline.streaming.retraining import retrain_and_answer
from touchline.streaming.teams import start_form_updates, start_scoring_updates

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | str | None]

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "data folder that holds the input tables as NAME.parquet",
    },
    "--output": {
        "required": True,
        "help": "folder for the results, which all jobs may share",
    },
    "--results": {"required": True, "help": "results CSV file, or a folder of them"},
    "--goals": {"required": True, "help": "goals CSV file, or a folder of them"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--classifier": {
        "required": True,
        "help": "class in pyspark.ml.classification, such as DecisionTreeClassifier",
    },
    "--params": {
        "type": json.loads,
        "default": {},
        "help": "its parameters as a JSON object",
    },
    "--joint": {
        "action": "store_true",
        "help": "boost the three outcomes on one loss, which takes longer",
    },
    "--json": {"required": True, "help": "file with one JSON object keyed by team"},
    "--home": {"required": True, "help": "exact name of the home team"},
    "--away": {"required": True, "help": "exact name of the away team"},
    "--neutral": {"action": "store_true", "help": "the match is on neutral ground"},
    "--delivery": {
        "required": True,
        "help": "name of the delivery; one that is already stored is skipped",
    },
    "--k": {"type": float, "help": f"Elo's update factor ({DEFAULT_RECIPE.k:g})"},
    "--home-advantage": {
        "type": float,
        "help": f"rating bonus of the home side ({DEFAULT_RECIPE.home_advantage:g})",
    },
    "--initial-rating": {
        "type": float,
        "help": f"rating of a new team ({DEFAULT_RECIPE.initial_rating:g})",
    },
    "--form-window": {
        "type": int,
        "help": f"matches that make up form ({DEFAULT_RECIPE.form_window})",
    },
    "--scoring-window": {
        "type": int,
        "help": f"matches in the scoring profile ({DEFAULT_RECIPE.scoring_window})",
    },
    "--drop-unplayed": {
        "action": "store_true",
        "help": "leave out matches without a score",
    },
    "--as-in-training": {
        "action": "store_true",
        "default": None,
        "help": "serve values by the rules of training",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFFS.test,
        "help": "first test day (%(default)s)",
    },
    "--calibration-cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFFS.calibration,
        "help": "first calibration day (%(default)s)",
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of arriving Parquet files per input table",
    },
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--interval": {
        "help": "time between batches, such as '1 minute'; without it, stop when the input is used up"
    },
}
_CUTOFF_OPTIONS = ("--cutoff", "--calibration-cutoff")
_FEATURE_OPTIONS = (
    "--k",
    "--home-advantage",
    "--initial-rating",
    "--form-window",
    "--scoring-window",
)
_STREAM_OPTIONS = ("--landing", "--files-per-batch", "--interval")

_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand. Its name and docstring become the command's name and help text."""

    def register(job: Job) -> Job:
        _JOBS[job] = (*options, "--output")
        return job

    return register


def _get_cutoffs(args: argparse.Namespace) -> Cutoffs:
    return Cutoffs(calibration=args.calibration_cutoff, test=args.cutoff)


def _get_model_suite(args: argparse.Namespace) -> Lineup:
    return Lineup(boosting=JointBoosting()) if args.joint else DEFAULT_MODEL_SUITE


def _get_feature_overrides(args: argparse.Namespace) -> dict:
    arg_values = {
        field.name: getattr(args, field.name, None) for field in fields(Recipe)
    }
    return {name: value for name, value in arg_values.items() if value is not None}


def _get_feature_config(args: argparse.Namespace) -> Recipe:
    return Recipe(**_get_feature_overrides(args))


def _get_optional_feature_config(args: argparse.Namespace) -> Recipe | None:
    """Return the feature config, or None if there are no overrides, so stored tables keep their original config."""
    return _get_feature_config(args) if _get_feature_overrides(args) else None


def _read_feeds(
    spark: SparkSession, args: argparse.Namespace, *tables: str
) -> list[DataFrame]:
    return [
        read_feed(spark, f"{args.landing}/{table}", table, args.files_per_batch)
        for table in tables
    ]


@_register_job("--results", "--goals", "--multiline")
def load_csv(spark, args):
    """Load CSV deliveries and print the data folder that the other jobs take as --input."""
    return ingest.write_input_tables(
        spark, args.results, args.goals, args.output, args.multiline
    )


@_register_job("--multiline")
def load_report(spark, args):
    """Show row counts, dates and null counts for all data loaded by load-csv."""
    return ingest.summarise_load_profiles(spark, args.output, args.multiline)


@_register_job("--input")
def export_csv(spark, args):
    """Write the match history as one CSV file and print its path."""
    return ingest.export_results(spark, args.input, args.output)


@_register_job("--input")
def quality_report(spark, args):
    """Profile the raw match history and run data quality checks on it."""
    return reports.write_quality_report(spark, args.input, args.output)


@_register_job("--input")
def labelled_history(spark, args):
    """Write valid matches with labels and sequence numbers, and quarantine the invalid ones."""
    return reports.write_labelled_history(spark, args.input, args.output)


@_register_job("--input")
def rating_history(spark, args):
    """Write every team's rating history with validity intervals."""
    return reports.write_rating_history(spark, args.input, args.output)


@_register_job("--input")
def parse_requests(spark, args):
    """Write the logged requests as typed fixtures and quarantine the invalid ones."""
    return reports.write_parsed_requests(spark, args.input, args.output)


@_register_job("--input", *_FEATURE_OPTIONS, "--drop-unplayed")
def training_table(spark, args):
    """Write the labelled feature table as CSV."""
    return training.write_training_table(
        spark,
        args.input,
        args.output,
        _get_feature_config(args),
        drop_unplayed=args.drop_unplayed,
    )


@_register_job("--input", *_FEATURE_OPTIONS)
def point_in_time(spark, args):
    """Write point-in-time features as of each match day, from result_feed and goal_feed."""
    return training.write_point_in_time_features(
        spark, args.input, args.output, _get_feature_config(args)
    )


@_register_job("--input", *_FEATURE_OPTIONS)
def store_features(spark, args):
    """Materialize the feature groups that the config requires and that are not yet in the feature store."""
    return assemble_training_table(
        spark, args.input, args.output, _get_feature_config(args)
    )


@_register_job("--input", *_FEATURE_OPTIONS, "--as-in-training", "--cutoff")
def tune_features(spark, args):
    """Write the feature table and snapshot using tuned rating parameters or explicit overrides."""
    recipe, _ = tuning.refresh_features(
        spark, args.input, args.output, args.cutoff, **_get_feature_overrides(args)
    )
    return recipe.to_json()


@_register_job("--results", "--goals", *_FEATURE_OPTIONS)
def training_table_from_csv(spark, args):
    """Build the feature CSV directly from CSV deliveries in one job."""
    return training.write_training_table_from_folders(
        spark, args.results, args.goals, args.output, _get_feature_config(args)
    )


@_register_job("--input", *_CUTOFF_OPTIONS)
def splits(spark, args):
    """Write the training, calibration and test sets."""
    return training.write_splits(spark, args.input, args.output, _get_cutoffs(args))


@_register_job("--input", *_CUTOFF_OPTIONS, "--joint")
def compare_models(spark, args):
    """Write the feature table, compare the four models and save the calibrated one."""
    return modelling.compare_models(
        spark, args.input, args.output, _get_cutoffs(args), _get_model_suite(args)
    ).metrics


@_register_job("--input", *_CUTOFF_OPTIONS, "--joint")
def diagnostics(spark, args):
    """Write the four diagnostic reports for the boosted models."""
    return modelling.diagnose_models(
        spark, args.input, args.output, _get_cutoffs(args), _get_model_suite(args)
    )


@_register_job("--input", "--classifier", "--params", *_CUTOFF_OPTIONS)
def calibrate(spark, args):
    """Train any probabilistic MLlib classifier, calibrate it and save it."""
    classifier_cls = getattr(classification, args.classifier, None)
    if not (
        isinstance(classifier_cls, type)
        and issubclass(classifier_cls, classification.ProbabilisticClassifier)
    ):
        raise ValueError(
            f"{args.classifier} is not a probabilistic classifier of MLlib"
        )
    return calibrate_classifiers(
        spark,
        args.input,
        args.output,
        {args.classifier: classifier_cls(**args.params)},
        _get_cutoffs(args),
    )


@_register_job("--input", *_CUTOFF_OPTIONS)
def learning_curve(spark, args):
    """Record the joint booster's loss at each iteration and save the best model."""
    return trace_boosting(spark, args.input, args.output, _get_cutoffs(args)).orderBy(
        "round_no", ascending=False
    )


@_register_job("--input", *_FEATURE_OPTIONS, "--as-in-training")
def snapshot(spark, args):
    """Save every team's current rating, form and scoring profile for serving."""
    return serving.write_team_snapshot(
        spark, args.input, args.output, _get_feature_config(args)
    )


@_register_job("--input", *_FEATURE_OPTIONS, "--as-in-training")
def export_snapshot(spark, args):
    """Write the snapshot as one JSON object keyed by team and print its path."""
    serving.write_team_state(spark, args.input, args.output, _get_feature_config(args))
    return serving.get_team_state_path(spark, args.output)


@_register_job("--json")
def import_snapshot(spark, args):
    """Import an external snapshot, stored as one JSON object keyed by team, for serving."""
    return serving.save_snapshot(read_keyed_snapshot(spark, args.json), args.output)


@_register_job("--input", *_CUTOFF_OPTIONS, "--joint")
def refresh(spark, args):
    """Rebuild features, models, snapshot and diagnostics, resuming any interrupted run."""
    return refresh_all(
        spark, args.input, args.output, _get_cutoffs(args), _get_model_suite(args)
    )


@_register_job()
def teams(spark, args):
    """List the teams available in the saved snapshot."""
    return serving.list_teams(spark, args.output).orderBy("sort_position")


@_register_job("--input")
def predict(spark, args):
    """Score the fixtures table with the saved model and snapshot."""
    return serving.write_predictions(spark, args.input, args.output)


@_register_job("--home", "--away", "--neutral")
def predict_match(spark, args):
    """Print the prediction for one fixture as JSON."""
    prediction = serving.predict_match(
        spark, args.output, args.home, args.away, args.neutral
    )
    return json.dumps(prediction, ensure_ascii=False, indent=2)


@_register_job("--input")
def tournament_lookup(spark, args):
    """Predict every pairing of each tournament's latest entrants."""
    return serving.write_tournament_lookup(spark, args.input, args.output)


@_register_job("--input")
def title_odds(spark, args):
    """Compute title odds for each tournament's entrants in a seeded knockout bracket."""
    return serving.write_title_odds(spark, args.input, args.output)


@_register_job("--input", *_CUTOFF_OPTIONS)
def serving_backtest(spark, args):
    """Backtest the effect of snapshot staleness on prediction quality over the test period."""
    return staleness.backtest_serving(
        spark, args.input, args.output, _get_cutoffs(args)
    )


@_register_job("--input")
def merge_updates(spark, args):
    """Merge result updates into the stored history."""
    return history.merge_updates(
        *read_tables(spark, args.input, "match_results", "result_updates"), args.output
    )


@_register_job("--input")
def upsert_snapshot(spark, args):
    """Apply result updates to the saved snapshot."""
    inputs = read_tables(
        spark, args.input, "match_results", "result_updates", "goalscorers"
    )
    return corrections.upsert_snapshot(*inputs, args.output)


@_register_job("--input", "--delivery", *_FEATURE_OPTIONS, "--as-in-training")
def append_features(spark, args):
    """Add a delivery of newer matches and goals to the stored history, training table and snapshot."""
    ledger = Ledger(spark, args.output, _get_optional_feature_config(args))
    ledger.add(
        args.delivery,
        *read_tables(spark, args.input, "match_results", "goalscorers"),
        later_days_only=True,
    )
    return ledger.rows()


@_register_job("--input")
def restate_features(spark, args):
    """Apply one delivery of result_updates to the tables stored by append-features."""
    ledger = Ledger(spark, args.output)
    ledger.correct(read_table(spark, args.input, "result_updates"))
    return ledger.rows()


@_register_job("--input", *_STREAM_OPTIONS)
def stream_history(spark, args):
    """Update the stored history, initialized from the input, from the result_updates stream."""
    history.StoredHistory(spark, args.output).start_from(
        read_table(spark, args.input, "match_results")
    )
    start_history_updates(
        *_read_feeds(spark, args, "result_updates"), args.output, args.interval
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_ratings(spark, args):
    """Update ratings from the match_results stream."""
    start_rating_updates(
        *_read_feeds(spark, args, "match_results"), args.output, args.interval
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_form(spark, args):
    """Update team form from the match_results stream."""
    start_form_updates(
        *_read_feeds(spark, args, "match_results"), args.output, args.interval
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_scoring(spark, args):
    """Update scoring profiles from the goalscorers stream."""
    start_scoring_updates(
        *_read_feeds(spark, args, "goalscorers"), args.output, args.interval
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_answers(spark, args):
    """Serve predictions for the request_log stream using the saved model and snapshot."""
    release = saved_release(spark, args.output)
    start_answers(
        *_read_feeds(spark, args, "request_log"),
        lambda: release,
        args.output,
        args.interval,
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_traffic(spark, args):
    """Count requests per hour in the request_log stream, validating teams against the saved snapshot."""
    known_teams_df = serving.load_snapshot(spark, args.output).select("team")
    start_traffic(
        *_read_feeds(spark, args, "request_log"),
        known_teams_df,
        args.output,
        args.interval,
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_monitor(spark, args):
    """Track monthly model quality from the forecasts and match_results streams."""
    start_monitor(
        *_read_feeds(spark, args, "forecasts", "match_results"),
        args.output,
        args.interval,
    ).awaitTermination()


@_register_job(*_STREAM_OPTIONS)
def stream_retraining(spark, args):
    """Retrain on the match_results and goalscorers streams while serving predictions for the request_log stream."""
    retrain_and_answer(
        *_read_feeds(spark, args, "match_results", "goalscorers", "request_log"),
        args.output,
        args.interval,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a preview of its result. The full result is in the output folder."""
    args = build_parser().parse_args(argv)
    try:
        result = args.job(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"touchline: {error}") from error
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
