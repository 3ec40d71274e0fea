"""Incrementally update each team's form and scoring profile from streams of results and goals.

The input is append-only, so a row evicted from a team's rolling window can never re-enter it. The stored window
and the current micro-batch are therefore enough to compute the new window, however late the rows arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.changes import DELETED
from touchline.operators.form import get_recent_matches, summarise_form
from touchline.operators.history import team_series, valid_matches
from touchline.operators.joins import KeyFilter, lookup_join
from touchline.operators.scoring import (
    TEAM_DAY_KEYS,
    last_scoring_days,
    count_goals_by_scorer,
    sum_scorer_counts,
    summarise_scoring,
)
from touchline.sources.scratch import materialize
from touchline.sources.store import TableSpec, TableStore
from touchline.streaming.runner import start_batch_commits

_FORM_TABLES = {
    "form": TableSpec(
        "team string, window_matches int, last_date date, form_points double, form_gf double, form_ga double",
        ["team"],
    ),
    "window": TableSpec(
        "team string, recency int, match_date date, is_away boolean, seq bigint, gf int, ga int, points int",
        ["team", "recency"],
    ),
}
_SCORING_TABLES = {
    "profiles": TableSpec(
        "team string, window_days int, last_date date, goals bigint, pen_share double, scorer_diversity double",
        ["team"],
    ),
    "tallies": TableSpec(
        "match_date date, team string, scorer string, goals bigint, pen_goals bigint",
        ["team", "match_date", "scorer"],
    ),
}


def open_form_store(spark: SparkSession, output_dir: str) -> TableStore:
    """Open the store containing the `form` table and `window`, the recent matches it is computed from."""
    return TableStore(spark, f"{output_dir}/live_form", _FORM_TABLES)


def start_form_updates(
    results_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    return start_batch_commits(
        results_df,
        open_form_store(results_df.sparkSession, output_dir),
        _compute_form_changes,
        interval,
    )


def _compute_form_changes(store: TableStore, batch: DataFrame) -> dict[str, DataFrame]:
    incoming_df = team_series(valid_matches(batch))
    stored_df = KeyFilter(incoming_df, "team").of(store.read("window")).drop("recency")
    recent_matches_df = materialize(
        get_recent_matches(stored_df.union(incoming_df.select(stored_df.columns)))
    )
    return {"form": summarise_form(recent_matches_df), "window": recent_matches_df}


def open_scoring_store(spark: SparkSession, output_dir: str) -> TableStore:
    """Open the store containing the `profiles` table and `tallies`, the underlying daily goal counts per scorer."""
    return TableStore(spark, f"{output_dir}/live_scoring", _SCORING_TABLES)


def start_scoring_updates(
    goals_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    return start_batch_commits(
        goals_df,
        open_scoring_store(goals_df.sparkSession, output_dir),
        _compute_scoring_changes,
        interval,
    )


def _compute_scoring_changes(
    store: TableStore, batch: DataFrame
) -> dict[str, DataFrame]:
    """Update profiles and goal counts. Counts are per scorer, so one whose same-day goals span batches counts once."""
    incoming_df = count_goals_by_scorer(batch).withColumn("is_stored", F.lit(False))
    stored_df = (
        KeyFilter(batch, "team")
        .of(store.read("tallies"))
        .withColumn("is_stored", F.lit(True))
    )
    grouped_by_scorer = stored_df.unionByName(incoming_df).groupBy(
        *TEAM_DAY_KEYS, "scorer"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("goals", "pen_goals"))
    goal_counts_df = materialize(
        grouped_by_scorer.agg(*sum_exprs, F.max("is_stored").alias("is_stored"))
    )
    recent_days_df = materialize(last_scoring_days(sum_scorer_counts(goal_counts_df)))
    flagged_df = lookup_join(
        goal_counts_df,
        recent_days_df.select(*TEAM_DAY_KEYS, F.lit(False).alias(DELETED)),
        TEAM_DAY_KEYS,
    ).fillna({DELETED: True})
    return {
        "profiles": summarise_scoring(recent_days_df),
        "tallies": flagged_df.filter(F.col("is_stored") | ~F.col(DELETED)),
    }
