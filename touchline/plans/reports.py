"""Reporting jobs that each publish tables derived from a single raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.elo import rate_matches
from touchline.operators.history import (
    invalid_matches,
    valid_matches,
    with_match_id,
    with_result,
)
from touchline.operators.profiling import (
    check_entry_requirements,
    count_outcomes,
    get_earliest_matches,
    profile_columns,
)
from touchline.operators.rating_views import rating_intervals
from touchline.operators.requests import INVALID, check_requests
from touchline.schemas import FIXTURE_AND_SCORE_COLUMNS
from touchline.sources.scratch import compact_for_write, materialize
from touchline.sources.tables import read_table
from touchline.sources.versions import publish


def write_labelled_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the valid matches with labels and chronological IDs, and the invalid matches as a separate table."""
    results = read_table(spark, input_dir, "match_results")
    matches = with_match_id(with_result(valid_matches(results)))
    tables = {
        "matches": matches,
        "invalid_matches": compact_for_write(invalid_matches(results)),
    }
    return publish(spark, f"{output_dir}/labelled_history", tables)["matches"]


def write_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish data quality tables for the raw history and return the summary. Failed checks do not fail the job."""
    results = read_table(spark, input_dir, "match_results")
    tables = {
        "summary": check_entry_requirements(results),
        "columns": profile_columns(results),
        "outcomes": count_outcomes(results),
        "earliest_matches": get_earliest_matches(results),
    }
    return publish(spark, f"{output_dir}/quality_report", tables)["summary"]


def write_rating_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish each team's rating history as validity intervals."""
    matches = valid_matches(read_table(spark, input_dir, "match_results")).select(
        *FIXTURE_AND_SCORE_COLUMNS
    )
    tables = {"intervals": rating_intervals(rate_matches(matches))}
    return publish(spark, f"{output_dir}/rating_history", tables)["intervals"]


def write_parsed_requests(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the parsed, deduplicated request log, and quarantine invalid requests with their raw payload."""
    validated = materialize(check_requests(read_table(spark, input_dir, "request_log")))
    invalid = compact_for_write(validated.filter(F.col("status") == INVALID))
    tables = {
        "requests": validated.select(
            "request_id", "request_date", "status", "home_team", "away_team", "neutral"
        ),
        "quarantine": invalid.select("request_id", "requested_at", "payload", "fault"),
    }
    return publish(spark, f"{output_dir}/parsed_requests", tables)["requests"]
