"""Rating pools: the connected components of the graph with teams as vertices and matches as edges.

Ratings in one pool never affect another, so pools can be rated independently and a correction only requires
recomputing the affected pools.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.joins import lookup_join


def find_pools(matches: DataFrame) -> DataFrame:
    """Return a materialized table mapping each `team` in the valid matches to its `pool`, the pool's minimum team name."""
    return connected_components(matches, "home_team", "away_team").toDF("team", "pool")


def with_pool(matches: DataFrame, pools: DataFrame) -> DataFrame:
    """Add `pool` to each match, dropping matches outside the given pools."""
    return lookup_join(matches, pools, {"home_team": "team"}, "inner")


def summarize_pools(matches: DataFrame) -> DataFrame:
    """Return each team's pool, with the pool's team and match counts."""
    pools = find_pools(matches)
    home_match_counts = matches.groupBy(F.col("home_team").alias("team")).count()
    pool_sizes = (
        pools.join(home_match_counts, "team", "left")
        .groupBy("pool")
        .agg(F.count("*").alias("pool_teams"), F.sum("count").alias("pool_matches"))
    )
    return lookup_join(pools, pool_sizes, ["pool"])
