"""Incrementally update monthly forecast quality metrics from separate streams of forecasts and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.outcomes import HOME_WIN, is_result, is_correct_prediction
from touchline.operators.evaluation import final_forecasts, score_forecasts
from touchline.operators.history import played_matches
from touchline.operators.joins import KeyFilter
from touchline.schemas import FORECASTS_SCHEMA
from touchline.sources.scratch import materialize
from touchline.sources.store import TableSpec, TableStore
from touchline.streaming.runner import start_batch_commits

_MONTHLY_GROUP_KEYS = ["model_name", "month_start"]
_SUM_COLUMNS = ("n_matches", "right", "home_wins", "loss")

# Losses are summed as decimals, so that retracting a superseded forecast leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(38, 20)"

_TABLES = {
    "forecasts": TableSpec(FORECASTS_SCHEMA, ["seq", "model_name"]),
    "outcomes": TableSpec("seq bigint, match_date date, result string", order=["seq"]),
    "sums": TableSpec(
        f"model_name string, month_start date, n_matches bigint, right bigint, home_wins bigint, loss {_EXACT_DECIMAL_TYPE}",
        _MONTHLY_GROUP_KEYS,
    ),
}


def _open(spark: SparkSession, output_dir: str) -> TableStore:
    return TableStore(spark, f"{output_dir}/live_quality", _TABLES)


def read_monthly_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    match_count = F.col("n_matches")
    sums_df = _open(spark, output_dir).read("sums")
    return sums_df.select(
        *_MONTHLY_GROUP_KEYS,
        match_count,
        (F.col("right") / match_count).alias("accuracy"),
        (F.col("home_wins") / match_count).alias("naive_accuracy"),
        (F.col("loss").cast("double") / match_count).alias("log_loss"),
    )


def start_monitor(
    forecasts_df: DataFrame,
    results_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each forecast once both it and its match result have arrived, in either order.

    A stream-stream join cannot retract a forecast that is revised later, so both sides are stored and each
    micro-batch replaces the metric contributions of the affected matches.
    """
    outcomes_df = played_matches(results_df).select("seq", "match_date", "result")
    events_df = forecasts_df.unionByName(outcomes_df, allowMissingColumns=True)
    return start_batch_commits(
        events_df,
        _open(forecasts_df.sparkSession, output_dir),
        _compute_monitor_changes,
        interval,
    )


def _compute_monitor_changes(
    store: TableStore, batch: DataFrame
) -> dict[str, DataFrame]:
    match_filter = KeyFilter(batch, "seq")
    old_forecasts_df, old_outcomes_df = (
        materialize(match_filter.of(store.read(table)))
        for table in ("forecasts", "outcomes")
    )
    new_outcomes_df = batch.filter(F.col("result").isNotNull()).select(
        old_outcomes_df.columns
    )
    forecasts_df = materialize(
        final_forecasts(
            old_forecasts_df.unionByName(batch.select(FORECASTS_SCHEMA.names))
        )
    )

    added_df = _compute_metric_contributions(
        score_forecasts(forecasts_df, old_outcomes_df.union(new_outcomes_df))
    )
    retracted_df = _compute_metric_contributions(
        score_forecasts(old_forecasts_df, old_outcomes_df)
    )
    deltas_df = added_df.union(
        retracted_df.withColumns({name: -F.col(name) for name in _SUM_COLUMNS})
    )
    sums_df = (
        store.read("sums")
        .unionByName(deltas_df)
        .groupBy(_MONTHLY_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return {"forecasts": forecasts_df, "outcomes": new_outcomes_df, "sums": sums_df}


def _compute_metric_contributions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "model_name",
        F.trunc("match_date", "month").alias("month_start"),
        F.lit(1).alias("n_matches"),
        is_correct_prediction().cast("int").alias("right"),
        is_result(HOME_WIN).cast("int").alias("home_wins"),
        F.col("loss").cast(_EXACT_DECIMAL_TYPE),
    )
