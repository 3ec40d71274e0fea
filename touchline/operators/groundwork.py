"""Intermediate tables shared by the training table and the snapshots, precomputed for jobs that build both."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.concurrency import run_concurrently
from touchline.operators.pools import find_pools
from touchline.operators.scoring import aggregate_daily_totals
from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class PrecomputedTables:
    """Optional precomputed rating `pools` and daily goal `totals`. Consumers compute whichever is missing."""

    pools: DataFrame | None = None
    totals: DataFrame | None = None

    def totals_of(self, goals: DataFrame) -> DataFrame:
        return aggregate_daily_totals(goals) if self.totals is None else self.totals


NO_PRECOMPUTED_TABLES = PrecomputedTables()


def precompute_tables(matches: DataFrame, goals: DataFrame) -> PrecomputedTables:
    """Materialize both tables for the given valid matches and goals. Neither depends on the recipe."""
    pools, totals = run_concurrently(
        matches.sparkSession,
        lambda: find_pools(matches),
        lambda: materialize(aggregate_daily_totals(goals)),
    )
    # Force a sort-merge join: the totals compress so well that Spark would broadcast even a million rows.
    return PrecomputedTables(pools, totals.hint("merge"))
