"""Incrementally update Elo ratings from a stream of results that may include late-arriving matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from touchline.operators.elo import TRAINING_RULES
from touchline.operators.history import invalid_matches, valid_matches
from touchline.plans.rerating import RATING_TABLES, rerate
from touchline.schemas import MATCH_RESULTS_SCHEMA, TEAM_RATINGS_SCHEMA
from touchline.sources.store import TableSpec, TableStore
from touchline.streaming.runner import start_batch_commits

_TABLES = {
    **RATING_TABLES,
    "invalid_matches": TableSpec(
        StructType([*MATCH_RESULTS_SCHEMA, StructField("reason", StringType())])
    ),
}


def open_ratings_store(spark: SparkSession, output_dir: str) -> TableStore:
    """Open the store containing the `ratings`, `rated_matches`, `pools` and `invalid_matches` tables."""
    return TableStore(spark, f"{output_dir}/live_ratings", _TABLES)


def read_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        open_ratings_store(spark, output_dir)
        .read("ratings")
        .select(TEAM_RATINGS_SCHEMA.names)
    )


def start_rating_updates(
    results_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update ratings per micro-batch, replaying only the affected pools, each from its earliest date in the batch."""
    return start_batch_commits(
        results_df,
        open_ratings_store(results_df.sparkSession, output_dir),
        _compute_rating_changes,
        interval,
    )


def _compute_rating_changes(
    store: TableStore, batch: DataFrame
) -> dict[str, DataFrame]:
    return rerate(store, [TRAINING_RULES], valid_matches(batch)).changes | {
        "invalid_matches": invalid_matches(batch)
    }
