"""Approximate Elo ratings for all time slices of a large pool, computed in a single pass.

The effect of initial Elo ratings decays over time. So instead of waiting for the previous slice, each slice resets all
ratings and warms up on a copy of the previous slice's last matches. The end of the warm-up is therefore rated twice,
and the difference between the two results estimates the error at the start of the slice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.history import MATCH_ORDER
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import (
    BLOCK,
    LAST_BLOCK,
    BLOCK_POSITION,
    Blocks,
    single_blocks,
)
from touchline.operators.replay import VARIANT, EloRules, Replay
from touchline.sources.scratch import materialize

ERROR = "estimated_error"

_SLICE_KEYS = ["pool", "_slice"]
_COMPARISON_FRACTION = 0.1


def rate_with_warm_up(
    slices: Blocks, slice_rows: int, warm_up_rows: int, elo_params: EloRules
) -> tuple[DataFrame, DataFrame]:
    """Rate pools that were sliced by `split_into_blocks_by_rank`.

    Returns the rated matches with their slice's error in `ERROR`, and the maximum error per pool. The error is
    the mean absolute difference between the two rating gaps over the last 10% of the warm-up, and 0 for a first slice.
    """
    has_next_slice = F.col(BLOCK) < F.col(LAST_BLOCK)
    remaining_rows = slice_rows - F.col(BLOCK_POSITION)
    slice_ids = F.sequence(
        BLOCK,
        F.col(BLOCK) + (has_next_slice & (remaining_rows <= warm_up_rows)).cast("int"),
    )
    matches = slices.rows.withColumn("_slice", F.explode(slice_ids)).withColumns(
        {
            "_warms_up": F.col("_slice") > F.col(BLOCK),
            "_compared": has_next_slice
            & (remaining_rows <= max(_COMPARISON_FRACTION * warm_up_rows, 1)),
        }
    )
    replayed = Replay(
        single_blocks(matches.drop(BLOCK_POSITION), _SLICE_KEYS, MATCH_ORDER),
        [elo_params],
    ).rated_games()
    replayed = materialize(replayed.filter("_compared OR NOT _warms_up").drop(VARIANT))

    elo_diff = F.col("home_elo_pre") - F.col("away_elo_pre")
    overlap_by_match = replayed.filter("_compared").groupBy("pool", "seq")
    match_errors = overlap_by_match.agg(
        F.max("_slice").alias("_slice"),
        (F.max(elo_diff) - F.min(elo_diff)).alias(ERROR),
    )
    slice_errors = materialize(
        match_errors.groupBy(_SLICE_KEYS).agg(F.avg(ERROR).alias(ERROR))
    )
    rated = lookup_join(
        replayed.filter("NOT _warms_up"), slice_errors, _SLICE_KEYS
    ).fillna(0.0, ERROR)
    return rated.drop("_slice", "_warms_up", "_compared"), slice_errors.groupBy(
        "pool"
    ).agg(F.max(ERROR).alias(ERROR))
